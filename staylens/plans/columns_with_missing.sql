WITH m AS (
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'host_id' AS column_name, count(*) FILTER (WHERE host_id IS NULL) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'host_name' AS column_name, count(*) FILTER (WHERE host_name IS NULL) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'neighbourhood_group' AS column_name, count(*) FILTER (WHERE neighbourhood_group IS NULL) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'neighbourhood' AS column_name, count(*) FILTER (WHERE neighbourhood IS NULL) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'room_type' AS column_name, count(*) FILTER (WHERE room_type IS NULL) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'minimum_nights' AS column_name, count(*) FILTER (WHERE minimum_nights IS NULL) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'number_of_reviews' AS column_name, count(*) FILTER (WHERE number_of_reviews IS NULL) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'last_review' AS column_name, count(*) FILTER (WHERE last_review IS NULL) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'reviews_per_month' AS column_name, count(*) FILTER (WHERE reviews_per_month IS NULL OR isnan(reviews_per_month)) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'calculated_host_listings_count' AS column_name, count(*) FILTER (WHERE calculated_host_listings_count IS NULL) AS total, count(*) AS rows FROM listings
UNION ALL SELECT 'availability_365' AS column_name, count(*) FILTER (WHERE availability_365 IS NULL) AS total, count(*) AS rows FROM listings
)
SELECT column_name, round_even(CAST(total AS DOUBLE) / rows, 3) AS fraction FROM m WHERE total > 1
