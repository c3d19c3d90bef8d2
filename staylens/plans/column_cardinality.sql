SELECT 'id' AS column_name, CAST(count(DISTINCT id) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'name' AS column_name, CAST(count(DISTINCT name) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'host_id' AS column_name, CAST(count(DISTINCT host_id) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'host_name' AS column_name, CAST(count(DISTINCT host_name) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'neighbourhood_group' AS column_name, CAST(count(DISTINCT neighbourhood_group) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'neighbourhood' AS column_name, CAST(count(DISTINCT neighbourhood) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'latitude' AS column_name, CAST(count(DISTINCT CASE WHEN NOT isnan(latitude) THEN latitude END) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'longitude' AS column_name, CAST(count(DISTINCT CASE WHEN NOT isnan(longitude) THEN longitude END) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'room_type' AS column_name, CAST(count(DISTINCT room_type) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'price' AS column_name, CAST(count(DISTINCT price) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'minimum_nights' AS column_name, CAST(count(DISTINCT minimum_nights) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'number_of_reviews' AS column_name, CAST(count(DISTINCT number_of_reviews) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'last_review' AS column_name, CAST(count(DISTINCT last_review) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'reviews_per_month' AS column_name, CAST(count(DISTINCT CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'calculated_host_listings_count' AS column_name, CAST(count(DISTINCT calculated_host_listings_count) AS BIGINT) AS n_distinct FROM listings
UNION ALL SELECT 'availability_365' AS column_name, CAST(count(DISTINCT availability_365) AS BIGINT) AS n_distinct FROM listings
