WITH cleaned AS (
    SELECT id, room_type, accommodates, latitude, longitude,
           regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS p
    FROM listing_details),
priced AS (
    SELECT * EXCLUDE (p), CASE WHEN regexp_full_match(p, '[+-]?\d+(\.\d+)?') THEN CAST(p AS DOUBLE) END AS price FROM cleaned),
pairs AS (
    SELECT a.id, b.id AS other, b.price,
           round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))), 6) AS metres
    FROM (SELECT DISTINCT * FROM priced) AS a
    JOIN (SELECT DISTINCT * FROM priced) AS b ON a.room_type = b.room_type AND a.accommodates = b.accommodates AND a.id <> b.id
    WHERE b.price IS NOT NULL AND a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL),
nearest AS (
    SELECT id, list(other ORDER BY metres, other) AS comparables, median(price) AS median_price
    FROM (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY metres, other) <= 10)
    GROUP BY id)
SELECT id, priced.price, coalesce(comparables, []) AS comparables, median_price FROM priced LEFT JOIN nearest USING (id)
