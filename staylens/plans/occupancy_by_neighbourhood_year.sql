WITH supply AS (
  SELECT neighbourhood, year, listings,
         sum(listings) OVER (PARTITION BY neighbourhood ORDER BY year) AS total_listings
  FROM (SELECT neighbourhood_cleansed AS neighbourhood, CAST(year(d) AS INTEGER) AS year, count(*) AS listings
        FROM (SELECT neighbourhood_cleansed,
                     CASE WHEN regexp_full_match(host_since, '\d{4}-\d{2}-\d{2}')
                          THEN CAST(try_strptime(host_since, '%Y-%m-%d') AS DATE) END AS d
              FROM listing_details) AS x
        WHERE d IS NOT NULL GROUP BY 1, 2) AS y
), demand AS (
  SELECT ld.neighbourhood_cleansed AS neighbourhood, r.year, count(*) AS reviews
  FROM (SELECT listing_id,
               CAST(year(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
                              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS year
        FROM reviews) AS r
  JOIN listing_details AS ld ON r.listing_id = ld.id
  WHERE r.year IS NOT NULL GROUP BY 1, 2
)
SELECT s.neighbourhood, s.year, CAST(s.listings AS BIGINT) AS listings,
       CAST(s.total_listings AS BIGINT) AS total_listings,
       CAST(d.reviews AS BIGINT) AS reviews, CAST(2 * d.reviews AS BIGINT) AS bookings,
       CAST(4 * d.reviews AS BIGINT) AS booked_nights,
       CAST(365 * s.total_listings AS BIGINT) AS available_nights,
       100.0e0 * (4 * d.reviews) / (365 * s.total_listings) AS occupancy_rate
FROM supply AS s JOIN demand AS d ON s.neighbourhood = d.neighbourhood AND s.year = d.year
