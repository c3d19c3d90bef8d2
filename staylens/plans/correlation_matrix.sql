WITH v AS (SELECT CAST(id AS DOUBLE) AS id, CAST(host_id AS DOUBLE) AS host_id, CAST(CASE WHEN NOT isnan(latitude) THEN latitude END AS DOUBLE) AS latitude, CAST(CASE WHEN NOT isnan(longitude) THEN longitude END AS DOUBLE) AS longitude, CAST(price AS DOUBLE) AS price, CAST(minimum_nights AS DOUBLE) AS minimum_nights, CAST(number_of_reviews AS DOUBLE) AS number_of_reviews, CAST(CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END AS DOUBLE) AS reviews_per_month, CAST(calculated_host_listings_count AS DOUBLE) AS calculated_host_listings_count, CAST(availability_365 AS DOUBLE) AS availability_365 FROM listings)
SELECT 'id' AS column_a, 'id' AS column_b, CASE WHEN regr_count(id, id) >= 2 AND regr_sxx(id, id) > 0 AND regr_syy(id, id) > 0 THEN 1.0e0 END AS r FROM v
UNION ALL SELECT 'id' AS column_a, 'host_id' AS column_b, CASE WHEN regr_count(id, host_id) >= 2 AND regr_sxx(id, host_id) > 0 AND regr_syy(id, host_id) > 0 THEN regr_sxy(id, host_id) / sqrt(regr_sxx(id, host_id) * regr_syy(id, host_id)) END AS r FROM v
UNION ALL SELECT 'id' AS column_a, 'latitude' AS column_b, CASE WHEN regr_count(id, latitude) >= 2 AND regr_sxx(id, latitude) > 0 AND regr_syy(id, latitude) > 0 THEN regr_sxy(id, latitude) / sqrt(regr_sxx(id, latitude) * regr_syy(id, latitude)) END AS r FROM v
UNION ALL SELECT 'id' AS column_a, 'longitude' AS column_b, CASE WHEN regr_count(id, longitude) >= 2 AND regr_sxx(id, longitude) > 0 AND regr_syy(id, longitude) > 0 THEN regr_sxy(id, longitude) / sqrt(regr_sxx(id, longitude) * regr_syy(id, longitude)) END AS r FROM v
UNION ALL SELECT 'id' AS column_a, 'price' AS column_b, CASE WHEN regr_count(id, price) >= 2 AND regr_sxx(id, price) > 0 AND regr_syy(id, price) > 0 THEN regr_sxy(id, price) / sqrt(regr_sxx(id, price) * regr_syy(id, price)) END AS r FROM v
UNION ALL SELECT 'id' AS column_a, 'minimum_nights' AS column_b, CASE WHEN regr_count(id, minimum_nights) >= 2 AND regr_sxx(id, minimum_nights) > 0 AND regr_syy(id, minimum_nights) > 0 THEN regr_sxy(id, minimum_nights) / sqrt(regr_sxx(id, minimum_nights) * regr_syy(id, minimum_nights)) END AS r FROM v
UNION ALL SELECT 'id' AS column_a, 'number_of_reviews' AS column_b, CASE WHEN regr_count(id, number_of_reviews) >= 2 AND regr_sxx(id, number_of_reviews) > 0 AND regr_syy(id, number_of_reviews) > 0 THEN regr_sxy(id, number_of_reviews) / sqrt(regr_sxx(id, number_of_reviews) * regr_syy(id, number_of_reviews)) END AS r FROM v
UNION ALL SELECT 'id' AS column_a, 'reviews_per_month' AS column_b, CASE WHEN regr_count(id, reviews_per_month) >= 2 AND regr_sxx(id, reviews_per_month) > 0 AND regr_syy(id, reviews_per_month) > 0 THEN regr_sxy(id, reviews_per_month) / sqrt(regr_sxx(id, reviews_per_month) * regr_syy(id, reviews_per_month)) END AS r FROM v
UNION ALL SELECT 'id' AS column_a, 'calculated_host_listings_count' AS column_b, CASE WHEN regr_count(id, calculated_host_listings_count) >= 2 AND regr_sxx(id, calculated_host_listings_count) > 0 AND regr_syy(id, calculated_host_listings_count) > 0 THEN regr_sxy(id, calculated_host_listings_count) / sqrt(regr_sxx(id, calculated_host_listings_count) * regr_syy(id, calculated_host_listings_count)) END AS r FROM v
UNION ALL SELECT 'id' AS column_a, 'availability_365' AS column_b, CASE WHEN regr_count(id, availability_365) >= 2 AND regr_sxx(id, availability_365) > 0 AND regr_syy(id, availability_365) > 0 THEN regr_sxy(id, availability_365) / sqrt(regr_sxx(id, availability_365) * regr_syy(id, availability_365)) END AS r FROM v
UNION ALL SELECT 'host_id' AS column_a, 'id' AS column_b, CASE WHEN regr_count(host_id, id) >= 2 AND regr_sxx(host_id, id) > 0 AND regr_syy(host_id, id) > 0 THEN regr_sxy(host_id, id) / sqrt(regr_sxx(host_id, id) * regr_syy(host_id, id)) END AS r FROM v
UNION ALL SELECT 'host_id' AS column_a, 'host_id' AS column_b, CASE WHEN regr_count(host_id, host_id) >= 2 AND regr_sxx(host_id, host_id) > 0 AND regr_syy(host_id, host_id) > 0 THEN 1.0e0 END AS r FROM v
UNION ALL SELECT 'host_id' AS column_a, 'latitude' AS column_b, CASE WHEN regr_count(host_id, latitude) >= 2 AND regr_sxx(host_id, latitude) > 0 AND regr_syy(host_id, latitude) > 0 THEN regr_sxy(host_id, latitude) / sqrt(regr_sxx(host_id, latitude) * regr_syy(host_id, latitude)) END AS r FROM v
UNION ALL SELECT 'host_id' AS column_a, 'longitude' AS column_b, CASE WHEN regr_count(host_id, longitude) >= 2 AND regr_sxx(host_id, longitude) > 0 AND regr_syy(host_id, longitude) > 0 THEN regr_sxy(host_id, longitude) / sqrt(regr_sxx(host_id, longitude) * regr_syy(host_id, longitude)) END AS r FROM v
UNION ALL SELECT 'host_id' AS column_a, 'price' AS column_b, CASE WHEN regr_count(host_id, price) >= 2 AND regr_sxx(host_id, price) > 0 AND regr_syy(host_id, price) > 0 THEN regr_sxy(host_id, price) / sqrt(regr_sxx(host_id, price) * regr_syy(host_id, price)) END AS r FROM v
UNION ALL SELECT 'host_id' AS column_a, 'minimum_nights' AS column_b, CASE WHEN regr_count(host_id, minimum_nights) >= 2 AND regr_sxx(host_id, minimum_nights) > 0 AND regr_syy(host_id, minimum_nights) > 0 THEN regr_sxy(host_id, minimum_nights) / sqrt(regr_sxx(host_id, minimum_nights) * regr_syy(host_id, minimum_nights)) END AS r FROM v
UNION ALL SELECT 'host_id' AS column_a, 'number_of_reviews' AS column_b, CASE WHEN regr_count(host_id, number_of_reviews) >= 2 AND regr_sxx(host_id, number_of_reviews) > 0 AND regr_syy(host_id, number_of_reviews) > 0 THEN regr_sxy(host_id, number_of_reviews) / sqrt(regr_sxx(host_id, number_of_reviews) * regr_syy(host_id, number_of_reviews)) END AS r FROM v
UNION ALL SELECT 'host_id' AS column_a, 'reviews_per_month' AS column_b, CASE WHEN regr_count(host_id, reviews_per_month) >= 2 AND regr_sxx(host_id, reviews_per_month) > 0 AND regr_syy(host_id, reviews_per_month) > 0 THEN regr_sxy(host_id, reviews_per_month) / sqrt(regr_sxx(host_id, reviews_per_month) * regr_syy(host_id, reviews_per_month)) END AS r FROM v
UNION ALL SELECT 'host_id' AS column_a, 'calculated_host_listings_count' AS column_b, CASE WHEN regr_count(host_id, calculated_host_listings_count) >= 2 AND regr_sxx(host_id, calculated_host_listings_count) > 0 AND regr_syy(host_id, calculated_host_listings_count) > 0 THEN regr_sxy(host_id, calculated_host_listings_count) / sqrt(regr_sxx(host_id, calculated_host_listings_count) * regr_syy(host_id, calculated_host_listings_count)) END AS r FROM v
UNION ALL SELECT 'host_id' AS column_a, 'availability_365' AS column_b, CASE WHEN regr_count(host_id, availability_365) >= 2 AND regr_sxx(host_id, availability_365) > 0 AND regr_syy(host_id, availability_365) > 0 THEN regr_sxy(host_id, availability_365) / sqrt(regr_sxx(host_id, availability_365) * regr_syy(host_id, availability_365)) END AS r FROM v
UNION ALL SELECT 'latitude' AS column_a, 'id' AS column_b, CASE WHEN regr_count(latitude, id) >= 2 AND regr_sxx(latitude, id) > 0 AND regr_syy(latitude, id) > 0 THEN regr_sxy(latitude, id) / sqrt(regr_sxx(latitude, id) * regr_syy(latitude, id)) END AS r FROM v
UNION ALL SELECT 'latitude' AS column_a, 'host_id' AS column_b, CASE WHEN regr_count(latitude, host_id) >= 2 AND regr_sxx(latitude, host_id) > 0 AND regr_syy(latitude, host_id) > 0 THEN regr_sxy(latitude, host_id) / sqrt(regr_sxx(latitude, host_id) * regr_syy(latitude, host_id)) END AS r FROM v
UNION ALL SELECT 'latitude' AS column_a, 'latitude' AS column_b, CASE WHEN regr_count(latitude, latitude) >= 2 AND regr_sxx(latitude, latitude) > 0 AND regr_syy(latitude, latitude) > 0 THEN 1.0e0 END AS r FROM v
UNION ALL SELECT 'latitude' AS column_a, 'longitude' AS column_b, CASE WHEN regr_count(latitude, longitude) >= 2 AND regr_sxx(latitude, longitude) > 0 AND regr_syy(latitude, longitude) > 0 THEN regr_sxy(latitude, longitude) / sqrt(regr_sxx(latitude, longitude) * regr_syy(latitude, longitude)) END AS r FROM v
UNION ALL SELECT 'latitude' AS column_a, 'price' AS column_b, CASE WHEN regr_count(latitude, price) >= 2 AND regr_sxx(latitude, price) > 0 AND regr_syy(latitude, price) > 0 THEN regr_sxy(latitude, price) / sqrt(regr_sxx(latitude, price) * regr_syy(latitude, price)) END AS r FROM v
UNION ALL SELECT 'latitude' AS column_a, 'minimum_nights' AS column_b, CASE WHEN regr_count(latitude, minimum_nights) >= 2 AND regr_sxx(latitude, minimum_nights) > 0 AND regr_syy(latitude, minimum_nights) > 0 THEN regr_sxy(latitude, minimum_nights) / sqrt(regr_sxx(latitude, minimum_nights) * regr_syy(latitude, minimum_nights)) END AS r FROM v
UNION ALL SELECT 'latitude' AS column_a, 'number_of_reviews' AS column_b, CASE WHEN regr_count(latitude, number_of_reviews) >= 2 AND regr_sxx(latitude, number_of_reviews) > 0 AND regr_syy(latitude, number_of_reviews) > 0 THEN regr_sxy(latitude, number_of_reviews) / sqrt(regr_sxx(latitude, number_of_reviews) * regr_syy(latitude, number_of_reviews)) END AS r FROM v
UNION ALL SELECT 'latitude' AS column_a, 'reviews_per_month' AS column_b, CASE WHEN regr_count(latitude, reviews_per_month) >= 2 AND regr_sxx(latitude, reviews_per_month) > 0 AND regr_syy(latitude, reviews_per_month) > 0 THEN regr_sxy(latitude, reviews_per_month) / sqrt(regr_sxx(latitude, reviews_per_month) * regr_syy(latitude, reviews_per_month)) END AS r FROM v
UNION ALL SELECT 'latitude' AS column_a, 'calculated_host_listings_count' AS column_b, CASE WHEN regr_count(latitude, calculated_host_listings_count) >= 2 AND regr_sxx(latitude, calculated_host_listings_count) > 0 AND regr_syy(latitude, calculated_host_listings_count) > 0 THEN regr_sxy(latitude, calculated_host_listings_count) / sqrt(regr_sxx(latitude, calculated_host_listings_count) * regr_syy(latitude, calculated_host_listings_count)) END AS r FROM v
UNION ALL SELECT 'latitude' AS column_a, 'availability_365' AS column_b, CASE WHEN regr_count(latitude, availability_365) >= 2 AND regr_sxx(latitude, availability_365) > 0 AND regr_syy(latitude, availability_365) > 0 THEN regr_sxy(latitude, availability_365) / sqrt(regr_sxx(latitude, availability_365) * regr_syy(latitude, availability_365)) END AS r FROM v
UNION ALL SELECT 'longitude' AS column_a, 'id' AS column_b, CASE WHEN regr_count(longitude, id) >= 2 AND regr_sxx(longitude, id) > 0 AND regr_syy(longitude, id) > 0 THEN regr_sxy(longitude, id) / sqrt(regr_sxx(longitude, id) * regr_syy(longitude, id)) END AS r FROM v
UNION ALL SELECT 'longitude' AS column_a, 'host_id' AS column_b, CASE WHEN regr_count(longitude, host_id) >= 2 AND regr_sxx(longitude, host_id) > 0 AND regr_syy(longitude, host_id) > 0 THEN regr_sxy(longitude, host_id) / sqrt(regr_sxx(longitude, host_id) * regr_syy(longitude, host_id)) END AS r FROM v
UNION ALL SELECT 'longitude' AS column_a, 'latitude' AS column_b, CASE WHEN regr_count(longitude, latitude) >= 2 AND regr_sxx(longitude, latitude) > 0 AND regr_syy(longitude, latitude) > 0 THEN regr_sxy(longitude, latitude) / sqrt(regr_sxx(longitude, latitude) * regr_syy(longitude, latitude)) END AS r FROM v
UNION ALL SELECT 'longitude' AS column_a, 'longitude' AS column_b, CASE WHEN regr_count(longitude, longitude) >= 2 AND regr_sxx(longitude, longitude) > 0 AND regr_syy(longitude, longitude) > 0 THEN 1.0e0 END AS r FROM v
UNION ALL SELECT 'longitude' AS column_a, 'price' AS column_b, CASE WHEN regr_count(longitude, price) >= 2 AND regr_sxx(longitude, price) > 0 AND regr_syy(longitude, price) > 0 THEN regr_sxy(longitude, price) / sqrt(regr_sxx(longitude, price) * regr_syy(longitude, price)) END AS r FROM v
UNION ALL SELECT 'longitude' AS column_a, 'minimum_nights' AS column_b, CASE WHEN regr_count(longitude, minimum_nights) >= 2 AND regr_sxx(longitude, minimum_nights) > 0 AND regr_syy(longitude, minimum_nights) > 0 THEN regr_sxy(longitude, minimum_nights) / sqrt(regr_sxx(longitude, minimum_nights) * regr_syy(longitude, minimum_nights)) END AS r FROM v
UNION ALL SELECT 'longitude' AS column_a, 'number_of_reviews' AS column_b, CASE WHEN regr_count(longitude, number_of_reviews) >= 2 AND regr_sxx(longitude, number_of_reviews) > 0 AND regr_syy(longitude, number_of_reviews) > 0 THEN regr_sxy(longitude, number_of_reviews) / sqrt(regr_sxx(longitude, number_of_reviews) * regr_syy(longitude, number_of_reviews)) END AS r FROM v
UNION ALL SELECT 'longitude' AS column_a, 'reviews_per_month' AS column_b, CASE WHEN regr_count(longitude, reviews_per_month) >= 2 AND regr_sxx(longitude, reviews_per_month) > 0 AND regr_syy(longitude, reviews_per_month) > 0 THEN regr_sxy(longitude, reviews_per_month) / sqrt(regr_sxx(longitude, reviews_per_month) * regr_syy(longitude, reviews_per_month)) END AS r FROM v
UNION ALL SELECT 'longitude' AS column_a, 'calculated_host_listings_count' AS column_b, CASE WHEN regr_count(longitude, calculated_host_listings_count) >= 2 AND regr_sxx(longitude, calculated_host_listings_count) > 0 AND regr_syy(longitude, calculated_host_listings_count) > 0 THEN regr_sxy(longitude, calculated_host_listings_count) / sqrt(regr_sxx(longitude, calculated_host_listings_count) * regr_syy(longitude, calculated_host_listings_count)) END AS r FROM v
UNION ALL SELECT 'longitude' AS column_a, 'availability_365' AS column_b, CASE WHEN regr_count(longitude, availability_365) >= 2 AND regr_sxx(longitude, availability_365) > 0 AND regr_syy(longitude, availability_365) > 0 THEN regr_sxy(longitude, availability_365) / sqrt(regr_sxx(longitude, availability_365) * regr_syy(longitude, availability_365)) END AS r FROM v
UNION ALL SELECT 'price' AS column_a, 'id' AS column_b, CASE WHEN regr_count(price, id) >= 2 AND regr_sxx(price, id) > 0 AND regr_syy(price, id) > 0 THEN regr_sxy(price, id) / sqrt(regr_sxx(price, id) * regr_syy(price, id)) END AS r FROM v
UNION ALL SELECT 'price' AS column_a, 'host_id' AS column_b, CASE WHEN regr_count(price, host_id) >= 2 AND regr_sxx(price, host_id) > 0 AND regr_syy(price, host_id) > 0 THEN regr_sxy(price, host_id) / sqrt(regr_sxx(price, host_id) * regr_syy(price, host_id)) END AS r FROM v
UNION ALL SELECT 'price' AS column_a, 'latitude' AS column_b, CASE WHEN regr_count(price, latitude) >= 2 AND regr_sxx(price, latitude) > 0 AND regr_syy(price, latitude) > 0 THEN regr_sxy(price, latitude) / sqrt(regr_sxx(price, latitude) * regr_syy(price, latitude)) END AS r FROM v
UNION ALL SELECT 'price' AS column_a, 'longitude' AS column_b, CASE WHEN regr_count(price, longitude) >= 2 AND regr_sxx(price, longitude) > 0 AND regr_syy(price, longitude) > 0 THEN regr_sxy(price, longitude) / sqrt(regr_sxx(price, longitude) * regr_syy(price, longitude)) END AS r FROM v
UNION ALL SELECT 'price' AS column_a, 'price' AS column_b, CASE WHEN regr_count(price, price) >= 2 AND regr_sxx(price, price) > 0 AND regr_syy(price, price) > 0 THEN 1.0e0 END AS r FROM v
UNION ALL SELECT 'price' AS column_a, 'minimum_nights' AS column_b, CASE WHEN regr_count(price, minimum_nights) >= 2 AND regr_sxx(price, minimum_nights) > 0 AND regr_syy(price, minimum_nights) > 0 THEN regr_sxy(price, minimum_nights) / sqrt(regr_sxx(price, minimum_nights) * regr_syy(price, minimum_nights)) END AS r FROM v
UNION ALL SELECT 'price' AS column_a, 'number_of_reviews' AS column_b, CASE WHEN regr_count(price, number_of_reviews) >= 2 AND regr_sxx(price, number_of_reviews) > 0 AND regr_syy(price, number_of_reviews) > 0 THEN regr_sxy(price, number_of_reviews) / sqrt(regr_sxx(price, number_of_reviews) * regr_syy(price, number_of_reviews)) END AS r FROM v
UNION ALL SELECT 'price' AS column_a, 'reviews_per_month' AS column_b, CASE WHEN regr_count(price, reviews_per_month) >= 2 AND regr_sxx(price, reviews_per_month) > 0 AND regr_syy(price, reviews_per_month) > 0 THEN regr_sxy(price, reviews_per_month) / sqrt(regr_sxx(price, reviews_per_month) * regr_syy(price, reviews_per_month)) END AS r FROM v
UNION ALL SELECT 'price' AS column_a, 'calculated_host_listings_count' AS column_b, CASE WHEN regr_count(price, calculated_host_listings_count) >= 2 AND regr_sxx(price, calculated_host_listings_count) > 0 AND regr_syy(price, calculated_host_listings_count) > 0 THEN regr_sxy(price, calculated_host_listings_count) / sqrt(regr_sxx(price, calculated_host_listings_count) * regr_syy(price, calculated_host_listings_count)) END AS r FROM v
UNION ALL SELECT 'price' AS column_a, 'availability_365' AS column_b, CASE WHEN regr_count(price, availability_365) >= 2 AND regr_sxx(price, availability_365) > 0 AND regr_syy(price, availability_365) > 0 THEN regr_sxy(price, availability_365) / sqrt(regr_sxx(price, availability_365) * regr_syy(price, availability_365)) END AS r FROM v
UNION ALL SELECT 'minimum_nights' AS column_a, 'id' AS column_b, CASE WHEN regr_count(minimum_nights, id) >= 2 AND regr_sxx(minimum_nights, id) > 0 AND regr_syy(minimum_nights, id) > 0 THEN regr_sxy(minimum_nights, id) / sqrt(regr_sxx(minimum_nights, id) * regr_syy(minimum_nights, id)) END AS r FROM v
UNION ALL SELECT 'minimum_nights' AS column_a, 'host_id' AS column_b, CASE WHEN regr_count(minimum_nights, host_id) >= 2 AND regr_sxx(minimum_nights, host_id) > 0 AND regr_syy(minimum_nights, host_id) > 0 THEN regr_sxy(minimum_nights, host_id) / sqrt(regr_sxx(minimum_nights, host_id) * regr_syy(minimum_nights, host_id)) END AS r FROM v
UNION ALL SELECT 'minimum_nights' AS column_a, 'latitude' AS column_b, CASE WHEN regr_count(minimum_nights, latitude) >= 2 AND regr_sxx(minimum_nights, latitude) > 0 AND regr_syy(minimum_nights, latitude) > 0 THEN regr_sxy(minimum_nights, latitude) / sqrt(regr_sxx(minimum_nights, latitude) * regr_syy(minimum_nights, latitude)) END AS r FROM v
UNION ALL SELECT 'minimum_nights' AS column_a, 'longitude' AS column_b, CASE WHEN regr_count(minimum_nights, longitude) >= 2 AND regr_sxx(minimum_nights, longitude) > 0 AND regr_syy(minimum_nights, longitude) > 0 THEN regr_sxy(minimum_nights, longitude) / sqrt(regr_sxx(minimum_nights, longitude) * regr_syy(minimum_nights, longitude)) END AS r FROM v
UNION ALL SELECT 'minimum_nights' AS column_a, 'price' AS column_b, CASE WHEN regr_count(minimum_nights, price) >= 2 AND regr_sxx(minimum_nights, price) > 0 AND regr_syy(minimum_nights, price) > 0 THEN regr_sxy(minimum_nights, price) / sqrt(regr_sxx(minimum_nights, price) * regr_syy(minimum_nights, price)) END AS r FROM v
UNION ALL SELECT 'minimum_nights' AS column_a, 'minimum_nights' AS column_b, CASE WHEN regr_count(minimum_nights, minimum_nights) >= 2 AND regr_sxx(minimum_nights, minimum_nights) > 0 AND regr_syy(minimum_nights, minimum_nights) > 0 THEN 1.0e0 END AS r FROM v
UNION ALL SELECT 'minimum_nights' AS column_a, 'number_of_reviews' AS column_b, CASE WHEN regr_count(minimum_nights, number_of_reviews) >= 2 AND regr_sxx(minimum_nights, number_of_reviews) > 0 AND regr_syy(minimum_nights, number_of_reviews) > 0 THEN regr_sxy(minimum_nights, number_of_reviews) / sqrt(regr_sxx(minimum_nights, number_of_reviews) * regr_syy(minimum_nights, number_of_reviews)) END AS r FROM v
UNION ALL SELECT 'minimum_nights' AS column_a, 'reviews_per_month' AS column_b, CASE WHEN regr_count(minimum_nights, reviews_per_month) >= 2 AND regr_sxx(minimum_nights, reviews_per_month) > 0 AND regr_syy(minimum_nights, reviews_per_month) > 0 THEN regr_sxy(minimum_nights, reviews_per_month) / sqrt(regr_sxx(minimum_nights, reviews_per_month) * regr_syy(minimum_nights, reviews_per_month)) END AS r FROM v
UNION ALL SELECT 'minimum_nights' AS column_a, 'calculated_host_listings_count' AS column_b, CASE WHEN regr_count(minimum_nights, calculated_host_listings_count) >= 2 AND regr_sxx(minimum_nights, calculated_host_listings_count) > 0 AND regr_syy(minimum_nights, calculated_host_listings_count) > 0 THEN regr_sxy(minimum_nights, calculated_host_listings_count) / sqrt(regr_sxx(minimum_nights, calculated_host_listings_count) * regr_syy(minimum_nights, calculated_host_listings_count)) END AS r FROM v
UNION ALL SELECT 'minimum_nights' AS column_a, 'availability_365' AS column_b, CASE WHEN regr_count(minimum_nights, availability_365) >= 2 AND regr_sxx(minimum_nights, availability_365) > 0 AND regr_syy(minimum_nights, availability_365) > 0 THEN regr_sxy(minimum_nights, availability_365) / sqrt(regr_sxx(minimum_nights, availability_365) * regr_syy(minimum_nights, availability_365)) END AS r FROM v
UNION ALL SELECT 'number_of_reviews' AS column_a, 'id' AS column_b, CASE WHEN regr_count(number_of_reviews, id) >= 2 AND regr_sxx(number_of_reviews, id) > 0 AND regr_syy(number_of_reviews, id) > 0 THEN regr_sxy(number_of_reviews, id) / sqrt(regr_sxx(number_of_reviews, id) * regr_syy(number_of_reviews, id)) END AS r FROM v
UNION ALL SELECT 'number_of_reviews' AS column_a, 'host_id' AS column_b, CASE WHEN regr_count(number_of_reviews, host_id) >= 2 AND regr_sxx(number_of_reviews, host_id) > 0 AND regr_syy(number_of_reviews, host_id) > 0 THEN regr_sxy(number_of_reviews, host_id) / sqrt(regr_sxx(number_of_reviews, host_id) * regr_syy(number_of_reviews, host_id)) END AS r FROM v
UNION ALL SELECT 'number_of_reviews' AS column_a, 'latitude' AS column_b, CASE WHEN regr_count(number_of_reviews, latitude) >= 2 AND regr_sxx(number_of_reviews, latitude) > 0 AND regr_syy(number_of_reviews, latitude) > 0 THEN regr_sxy(number_of_reviews, latitude) / sqrt(regr_sxx(number_of_reviews, latitude) * regr_syy(number_of_reviews, latitude)) END AS r FROM v
UNION ALL SELECT 'number_of_reviews' AS column_a, 'longitude' AS column_b, CASE WHEN regr_count(number_of_reviews, longitude) >= 2 AND regr_sxx(number_of_reviews, longitude) > 0 AND regr_syy(number_of_reviews, longitude) > 0 THEN regr_sxy(number_of_reviews, longitude) / sqrt(regr_sxx(number_of_reviews, longitude) * regr_syy(number_of_reviews, longitude)) END AS r FROM v
UNION ALL SELECT 'number_of_reviews' AS column_a, 'price' AS column_b, CASE WHEN regr_count(number_of_reviews, price) >= 2 AND regr_sxx(number_of_reviews, price) > 0 AND regr_syy(number_of_reviews, price) > 0 THEN regr_sxy(number_of_reviews, price) / sqrt(regr_sxx(number_of_reviews, price) * regr_syy(number_of_reviews, price)) END AS r FROM v
UNION ALL SELECT 'number_of_reviews' AS column_a, 'minimum_nights' AS column_b, CASE WHEN regr_count(number_of_reviews, minimum_nights) >= 2 AND regr_sxx(number_of_reviews, minimum_nights) > 0 AND regr_syy(number_of_reviews, minimum_nights) > 0 THEN regr_sxy(number_of_reviews, minimum_nights) / sqrt(regr_sxx(number_of_reviews, minimum_nights) * regr_syy(number_of_reviews, minimum_nights)) END AS r FROM v
UNION ALL SELECT 'number_of_reviews' AS column_a, 'number_of_reviews' AS column_b, CASE WHEN regr_count(number_of_reviews, number_of_reviews) >= 2 AND regr_sxx(number_of_reviews, number_of_reviews) > 0 AND regr_syy(number_of_reviews, number_of_reviews) > 0 THEN 1.0e0 END AS r FROM v
UNION ALL SELECT 'number_of_reviews' AS column_a, 'reviews_per_month' AS column_b, CASE WHEN regr_count(number_of_reviews, reviews_per_month) >= 2 AND regr_sxx(number_of_reviews, reviews_per_month) > 0 AND regr_syy(number_of_reviews, reviews_per_month) > 0 THEN regr_sxy(number_of_reviews, reviews_per_month) / sqrt(regr_sxx(number_of_reviews, reviews_per_month) * regr_syy(number_of_reviews, reviews_per_month)) END AS r FROM v
UNION ALL SELECT 'number_of_reviews' AS column_a, 'calculated_host_listings_count' AS column_b, CASE WHEN regr_count(number_of_reviews, calculated_host_listings_count) >= 2 AND regr_sxx(number_of_reviews, calculated_host_listings_count) > 0 AND regr_syy(number_of_reviews, calculated_host_listings_count) > 0 THEN regr_sxy(number_of_reviews, calculated_host_listings_count) / sqrt(regr_sxx(number_of_reviews, calculated_host_listings_count) * regr_syy(number_of_reviews, calculated_host_listings_count)) END AS r FROM v
UNION ALL SELECT 'number_of_reviews' AS column_a, 'availability_365' AS column_b, CASE WHEN regr_count(number_of_reviews, availability_365) >= 2 AND regr_sxx(number_of_reviews, availability_365) > 0 AND regr_syy(number_of_reviews, availability_365) > 0 THEN regr_sxy(number_of_reviews, availability_365) / sqrt(regr_sxx(number_of_reviews, availability_365) * regr_syy(number_of_reviews, availability_365)) END AS r FROM v
UNION ALL SELECT 'reviews_per_month' AS column_a, 'id' AS column_b, CASE WHEN regr_count(reviews_per_month, id) >= 2 AND regr_sxx(reviews_per_month, id) > 0 AND regr_syy(reviews_per_month, id) > 0 THEN regr_sxy(reviews_per_month, id) / sqrt(regr_sxx(reviews_per_month, id) * regr_syy(reviews_per_month, id)) END AS r FROM v
UNION ALL SELECT 'reviews_per_month' AS column_a, 'host_id' AS column_b, CASE WHEN regr_count(reviews_per_month, host_id) >= 2 AND regr_sxx(reviews_per_month, host_id) > 0 AND regr_syy(reviews_per_month, host_id) > 0 THEN regr_sxy(reviews_per_month, host_id) / sqrt(regr_sxx(reviews_per_month, host_id) * regr_syy(reviews_per_month, host_id)) END AS r FROM v
UNION ALL SELECT 'reviews_per_month' AS column_a, 'latitude' AS column_b, CASE WHEN regr_count(reviews_per_month, latitude) >= 2 AND regr_sxx(reviews_per_month, latitude) > 0 AND regr_syy(reviews_per_month, latitude) > 0 THEN regr_sxy(reviews_per_month, latitude) / sqrt(regr_sxx(reviews_per_month, latitude) * regr_syy(reviews_per_month, latitude)) END AS r FROM v
UNION ALL SELECT 'reviews_per_month' AS column_a, 'longitude' AS column_b, CASE WHEN regr_count(reviews_per_month, longitude) >= 2 AND regr_sxx(reviews_per_month, longitude) > 0 AND regr_syy(reviews_per_month, longitude) > 0 THEN regr_sxy(reviews_per_month, longitude) / sqrt(regr_sxx(reviews_per_month, longitude) * regr_syy(reviews_per_month, longitude)) END AS r FROM v
UNION ALL SELECT 'reviews_per_month' AS column_a, 'price' AS column_b, CASE WHEN regr_count(reviews_per_month, price) >= 2 AND regr_sxx(reviews_per_month, price) > 0 AND regr_syy(reviews_per_month, price) > 0 THEN regr_sxy(reviews_per_month, price) / sqrt(regr_sxx(reviews_per_month, price) * regr_syy(reviews_per_month, price)) END AS r FROM v
UNION ALL SELECT 'reviews_per_month' AS column_a, 'minimum_nights' AS column_b, CASE WHEN regr_count(reviews_per_month, minimum_nights) >= 2 AND regr_sxx(reviews_per_month, minimum_nights) > 0 AND regr_syy(reviews_per_month, minimum_nights) > 0 THEN regr_sxy(reviews_per_month, minimum_nights) / sqrt(regr_sxx(reviews_per_month, minimum_nights) * regr_syy(reviews_per_month, minimum_nights)) END AS r FROM v
UNION ALL SELECT 'reviews_per_month' AS column_a, 'number_of_reviews' AS column_b, CASE WHEN regr_count(reviews_per_month, number_of_reviews) >= 2 AND regr_sxx(reviews_per_month, number_of_reviews) > 0 AND regr_syy(reviews_per_month, number_of_reviews) > 0 THEN regr_sxy(reviews_per_month, number_of_reviews) / sqrt(regr_sxx(reviews_per_month, number_of_reviews) * regr_syy(reviews_per_month, number_of_reviews)) END AS r FROM v
UNION ALL SELECT 'reviews_per_month' AS column_a, 'reviews_per_month' AS column_b, CASE WHEN regr_count(reviews_per_month, reviews_per_month) >= 2 AND regr_sxx(reviews_per_month, reviews_per_month) > 0 AND regr_syy(reviews_per_month, reviews_per_month) > 0 THEN 1.0e0 END AS r FROM v
UNION ALL SELECT 'reviews_per_month' AS column_a, 'calculated_host_listings_count' AS column_b, CASE WHEN regr_count(reviews_per_month, calculated_host_listings_count) >= 2 AND regr_sxx(reviews_per_month, calculated_host_listings_count) > 0 AND regr_syy(reviews_per_month, calculated_host_listings_count) > 0 THEN regr_sxy(reviews_per_month, calculated_host_listings_count) / sqrt(regr_sxx(reviews_per_month, calculated_host_listings_count) * regr_syy(reviews_per_month, calculated_host_listings_count)) END AS r FROM v
UNION ALL SELECT 'reviews_per_month' AS column_a, 'availability_365' AS column_b, CASE WHEN regr_count(reviews_per_month, availability_365) >= 2 AND regr_sxx(reviews_per_month, availability_365) > 0 AND regr_syy(reviews_per_month, availability_365) > 0 THEN regr_sxy(reviews_per_month, availability_365) / sqrt(regr_sxx(reviews_per_month, availability_365) * regr_syy(reviews_per_month, availability_365)) END AS r FROM v
UNION ALL SELECT 'calculated_host_listings_count' AS column_a, 'id' AS column_b, CASE WHEN regr_count(calculated_host_listings_count, id) >= 2 AND regr_sxx(calculated_host_listings_count, id) > 0 AND regr_syy(calculated_host_listings_count, id) > 0 THEN regr_sxy(calculated_host_listings_count, id) / sqrt(regr_sxx(calculated_host_listings_count, id) * regr_syy(calculated_host_listings_count, id)) END AS r FROM v
UNION ALL SELECT 'calculated_host_listings_count' AS column_a, 'host_id' AS column_b, CASE WHEN regr_count(calculated_host_listings_count, host_id) >= 2 AND regr_sxx(calculated_host_listings_count, host_id) > 0 AND regr_syy(calculated_host_listings_count, host_id) > 0 THEN regr_sxy(calculated_host_listings_count, host_id) / sqrt(regr_sxx(calculated_host_listings_count, host_id) * regr_syy(calculated_host_listings_count, host_id)) END AS r FROM v
UNION ALL SELECT 'calculated_host_listings_count' AS column_a, 'latitude' AS column_b, CASE WHEN regr_count(calculated_host_listings_count, latitude) >= 2 AND regr_sxx(calculated_host_listings_count, latitude) > 0 AND regr_syy(calculated_host_listings_count, latitude) > 0 THEN regr_sxy(calculated_host_listings_count, latitude) / sqrt(regr_sxx(calculated_host_listings_count, latitude) * regr_syy(calculated_host_listings_count, latitude)) END AS r FROM v
UNION ALL SELECT 'calculated_host_listings_count' AS column_a, 'longitude' AS column_b, CASE WHEN regr_count(calculated_host_listings_count, longitude) >= 2 AND regr_sxx(calculated_host_listings_count, longitude) > 0 AND regr_syy(calculated_host_listings_count, longitude) > 0 THEN regr_sxy(calculated_host_listings_count, longitude) / sqrt(regr_sxx(calculated_host_listings_count, longitude) * regr_syy(calculated_host_listings_count, longitude)) END AS r FROM v
UNION ALL SELECT 'calculated_host_listings_count' AS column_a, 'price' AS column_b, CASE WHEN regr_count(calculated_host_listings_count, price) >= 2 AND regr_sxx(calculated_host_listings_count, price) > 0 AND regr_syy(calculated_host_listings_count, price) > 0 THEN regr_sxy(calculated_host_listings_count, price) / sqrt(regr_sxx(calculated_host_listings_count, price) * regr_syy(calculated_host_listings_count, price)) END AS r FROM v
UNION ALL SELECT 'calculated_host_listings_count' AS column_a, 'minimum_nights' AS column_b, CASE WHEN regr_count(calculated_host_listings_count, minimum_nights) >= 2 AND regr_sxx(calculated_host_listings_count, minimum_nights) > 0 AND regr_syy(calculated_host_listings_count, minimum_nights) > 0 THEN regr_sxy(calculated_host_listings_count, minimum_nights) / sqrt(regr_sxx(calculated_host_listings_count, minimum_nights) * regr_syy(calculated_host_listings_count, minimum_nights)) END AS r FROM v
UNION ALL SELECT 'calculated_host_listings_count' AS column_a, 'number_of_reviews' AS column_b, CASE WHEN regr_count(calculated_host_listings_count, number_of_reviews) >= 2 AND regr_sxx(calculated_host_listings_count, number_of_reviews) > 0 AND regr_syy(calculated_host_listings_count, number_of_reviews) > 0 THEN regr_sxy(calculated_host_listings_count, number_of_reviews) / sqrt(regr_sxx(calculated_host_listings_count, number_of_reviews) * regr_syy(calculated_host_listings_count, number_of_reviews)) END AS r FROM v
UNION ALL SELECT 'calculated_host_listings_count' AS column_a, 'reviews_per_month' AS column_b, CASE WHEN regr_count(calculated_host_listings_count, reviews_per_month) >= 2 AND regr_sxx(calculated_host_listings_count, reviews_per_month) > 0 AND regr_syy(calculated_host_listings_count, reviews_per_month) > 0 THEN regr_sxy(calculated_host_listings_count, reviews_per_month) / sqrt(regr_sxx(calculated_host_listings_count, reviews_per_month) * regr_syy(calculated_host_listings_count, reviews_per_month)) END AS r FROM v
UNION ALL SELECT 'calculated_host_listings_count' AS column_a, 'calculated_host_listings_count' AS column_b, CASE WHEN regr_count(calculated_host_listings_count, calculated_host_listings_count) >= 2 AND regr_sxx(calculated_host_listings_count, calculated_host_listings_count) > 0 AND regr_syy(calculated_host_listings_count, calculated_host_listings_count) > 0 THEN 1.0e0 END AS r FROM v
UNION ALL SELECT 'calculated_host_listings_count' AS column_a, 'availability_365' AS column_b, CASE WHEN regr_count(calculated_host_listings_count, availability_365) >= 2 AND regr_sxx(calculated_host_listings_count, availability_365) > 0 AND regr_syy(calculated_host_listings_count, availability_365) > 0 THEN regr_sxy(calculated_host_listings_count, availability_365) / sqrt(regr_sxx(calculated_host_listings_count, availability_365) * regr_syy(calculated_host_listings_count, availability_365)) END AS r FROM v
UNION ALL SELECT 'availability_365' AS column_a, 'id' AS column_b, CASE WHEN regr_count(availability_365, id) >= 2 AND regr_sxx(availability_365, id) > 0 AND regr_syy(availability_365, id) > 0 THEN regr_sxy(availability_365, id) / sqrt(regr_sxx(availability_365, id) * regr_syy(availability_365, id)) END AS r FROM v
UNION ALL SELECT 'availability_365' AS column_a, 'host_id' AS column_b, CASE WHEN regr_count(availability_365, host_id) >= 2 AND regr_sxx(availability_365, host_id) > 0 AND regr_syy(availability_365, host_id) > 0 THEN regr_sxy(availability_365, host_id) / sqrt(regr_sxx(availability_365, host_id) * regr_syy(availability_365, host_id)) END AS r FROM v
UNION ALL SELECT 'availability_365' AS column_a, 'latitude' AS column_b, CASE WHEN regr_count(availability_365, latitude) >= 2 AND regr_sxx(availability_365, latitude) > 0 AND regr_syy(availability_365, latitude) > 0 THEN regr_sxy(availability_365, latitude) / sqrt(regr_sxx(availability_365, latitude) * regr_syy(availability_365, latitude)) END AS r FROM v
UNION ALL SELECT 'availability_365' AS column_a, 'longitude' AS column_b, CASE WHEN regr_count(availability_365, longitude) >= 2 AND regr_sxx(availability_365, longitude) > 0 AND regr_syy(availability_365, longitude) > 0 THEN regr_sxy(availability_365, longitude) / sqrt(regr_sxx(availability_365, longitude) * regr_syy(availability_365, longitude)) END AS r FROM v
UNION ALL SELECT 'availability_365' AS column_a, 'price' AS column_b, CASE WHEN regr_count(availability_365, price) >= 2 AND regr_sxx(availability_365, price) > 0 AND regr_syy(availability_365, price) > 0 THEN regr_sxy(availability_365, price) / sqrt(regr_sxx(availability_365, price) * regr_syy(availability_365, price)) END AS r FROM v
UNION ALL SELECT 'availability_365' AS column_a, 'minimum_nights' AS column_b, CASE WHEN regr_count(availability_365, minimum_nights) >= 2 AND regr_sxx(availability_365, minimum_nights) > 0 AND regr_syy(availability_365, minimum_nights) > 0 THEN regr_sxy(availability_365, minimum_nights) / sqrt(regr_sxx(availability_365, minimum_nights) * regr_syy(availability_365, minimum_nights)) END AS r FROM v
UNION ALL SELECT 'availability_365' AS column_a, 'number_of_reviews' AS column_b, CASE WHEN regr_count(availability_365, number_of_reviews) >= 2 AND regr_sxx(availability_365, number_of_reviews) > 0 AND regr_syy(availability_365, number_of_reviews) > 0 THEN regr_sxy(availability_365, number_of_reviews) / sqrt(regr_sxx(availability_365, number_of_reviews) * regr_syy(availability_365, number_of_reviews)) END AS r FROM v
UNION ALL SELECT 'availability_365' AS column_a, 'reviews_per_month' AS column_b, CASE WHEN regr_count(availability_365, reviews_per_month) >= 2 AND regr_sxx(availability_365, reviews_per_month) > 0 AND regr_syy(availability_365, reviews_per_month) > 0 THEN regr_sxy(availability_365, reviews_per_month) / sqrt(regr_sxx(availability_365, reviews_per_month) * regr_syy(availability_365, reviews_per_month)) END AS r FROM v
UNION ALL SELECT 'availability_365' AS column_a, 'calculated_host_listings_count' AS column_b, CASE WHEN regr_count(availability_365, calculated_host_listings_count) >= 2 AND regr_sxx(availability_365, calculated_host_listings_count) > 0 AND regr_syy(availability_365, calculated_host_listings_count) > 0 THEN regr_sxy(availability_365, calculated_host_listings_count) / sqrt(regr_sxx(availability_365, calculated_host_listings_count) * regr_syy(availability_365, calculated_host_listings_count)) END AS r FROM v
UNION ALL SELECT 'availability_365' AS column_a, 'availability_365' AS column_b, CASE WHEN regr_count(availability_365, availability_365) >= 2 AND regr_sxx(availability_365, availability_365) > 0 AND regr_syy(availability_365, availability_365) > 0 THEN 1.0e0 END AS r FROM v
