SELECT room_type, CAST(floor(price / 5000) AS BIGINT) AS price_bin, CAST(floor(minimum_nights / 7) AS BIGINT) AS nights_bin,
       CAST(count(*) AS BIGINT) AS count
FROM listings WHERE room_type IS NOT NULL GROUP BY 1, 2, 3
