SELECT 'id' AS column_name, CAST(count(id) AS BIGINT) AS count, CAST(avg(id) AS DOUBLE) AS mean,
       CAST(stddev_samp(id) AS DOUBLE) AS std, CAST(min(id) AS DOUBLE) AS min,
       CAST(quantile_cont(id, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(id, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(id, 0.75) AS DOUBLE) AS p75, CAST(max(id) AS DOUBLE) AS max
FROM listings
UNION ALL
SELECT 'host_id' AS column_name, CAST(count(host_id) AS BIGINT) AS count, CAST(avg(host_id) AS DOUBLE) AS mean,
       CAST(stddev_samp(host_id) AS DOUBLE) AS std, CAST(min(host_id) AS DOUBLE) AS min,
       CAST(quantile_cont(host_id, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(host_id, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(host_id, 0.75) AS DOUBLE) AS p75, CAST(max(host_id) AS DOUBLE) AS max
FROM listings
UNION ALL
SELECT 'latitude' AS column_name, CAST(count(CASE WHEN NOT isnan(latitude) THEN latitude END) AS BIGINT) AS count, CAST(avg(CASE WHEN NOT isnan(latitude) THEN latitude END) AS DOUBLE) AS mean,
       CAST(stddev_samp(CASE WHEN NOT isnan(latitude) THEN latitude END) AS DOUBLE) AS std, CAST(min(CASE WHEN NOT isnan(latitude) THEN latitude END) AS DOUBLE) AS min,
       CAST(quantile_cont(CASE WHEN NOT isnan(latitude) THEN latitude END, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(CASE WHEN NOT isnan(latitude) THEN latitude END, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(CASE WHEN NOT isnan(latitude) THEN latitude END, 0.75) AS DOUBLE) AS p75, CAST(max(CASE WHEN NOT isnan(latitude) THEN latitude END) AS DOUBLE) AS max
FROM listings
UNION ALL
SELECT 'longitude' AS column_name, CAST(count(CASE WHEN NOT isnan(longitude) THEN longitude END) AS BIGINT) AS count, CAST(avg(CASE WHEN NOT isnan(longitude) THEN longitude END) AS DOUBLE) AS mean,
       CAST(stddev_samp(CASE WHEN NOT isnan(longitude) THEN longitude END) AS DOUBLE) AS std, CAST(min(CASE WHEN NOT isnan(longitude) THEN longitude END) AS DOUBLE) AS min,
       CAST(quantile_cont(CASE WHEN NOT isnan(longitude) THEN longitude END, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(CASE WHEN NOT isnan(longitude) THEN longitude END, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(CASE WHEN NOT isnan(longitude) THEN longitude END, 0.75) AS DOUBLE) AS p75, CAST(max(CASE WHEN NOT isnan(longitude) THEN longitude END) AS DOUBLE) AS max
FROM listings
UNION ALL
SELECT 'price' AS column_name, CAST(count(price) AS BIGINT) AS count, CAST(avg(price) AS DOUBLE) AS mean,
       CAST(stddev_samp(price) AS DOUBLE) AS std, CAST(min(price) AS DOUBLE) AS min,
       CAST(quantile_cont(price, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(price, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(price, 0.75) AS DOUBLE) AS p75, CAST(max(price) AS DOUBLE) AS max
FROM listings
UNION ALL
SELECT 'minimum_nights' AS column_name, CAST(count(minimum_nights) AS BIGINT) AS count, CAST(avg(minimum_nights) AS DOUBLE) AS mean,
       CAST(stddev_samp(minimum_nights) AS DOUBLE) AS std, CAST(min(minimum_nights) AS DOUBLE) AS min,
       CAST(quantile_cont(minimum_nights, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(minimum_nights, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(minimum_nights, 0.75) AS DOUBLE) AS p75, CAST(max(minimum_nights) AS DOUBLE) AS max
FROM listings
UNION ALL
SELECT 'number_of_reviews' AS column_name, CAST(count(number_of_reviews) AS BIGINT) AS count, CAST(avg(number_of_reviews) AS DOUBLE) AS mean,
       CAST(stddev_samp(number_of_reviews) AS DOUBLE) AS std, CAST(min(number_of_reviews) AS DOUBLE) AS min,
       CAST(quantile_cont(number_of_reviews, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(number_of_reviews, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(number_of_reviews, 0.75) AS DOUBLE) AS p75, CAST(max(number_of_reviews) AS DOUBLE) AS max
FROM listings
UNION ALL
SELECT 'reviews_per_month' AS column_name, CAST(count(CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END) AS BIGINT) AS count, CAST(avg(CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END) AS DOUBLE) AS mean,
       CAST(stddev_samp(CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END) AS DOUBLE) AS std, CAST(min(CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END) AS DOUBLE) AS min,
       CAST(quantile_cont(CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END, 0.75) AS DOUBLE) AS p75, CAST(max(CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END) AS DOUBLE) AS max
FROM listings
UNION ALL
SELECT 'calculated_host_listings_count' AS column_name, CAST(count(calculated_host_listings_count) AS BIGINT) AS count, CAST(avg(calculated_host_listings_count) AS DOUBLE) AS mean,
       CAST(stddev_samp(calculated_host_listings_count) AS DOUBLE) AS std, CAST(min(calculated_host_listings_count) AS DOUBLE) AS min,
       CAST(quantile_cont(calculated_host_listings_count, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(calculated_host_listings_count, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(calculated_host_listings_count, 0.75) AS DOUBLE) AS p75, CAST(max(calculated_host_listings_count) AS DOUBLE) AS max
FROM listings
UNION ALL
SELECT 'availability_365' AS column_name, CAST(count(availability_365) AS BIGINT) AS count, CAST(avg(availability_365) AS DOUBLE) AS mean,
       CAST(stddev_samp(availability_365) AS DOUBLE) AS std, CAST(min(availability_365) AS DOUBLE) AS min,
       CAST(quantile_cont(availability_365, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(availability_365, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(availability_365, 0.75) AS DOUBLE) AS p75, CAST(max(availability_365) AS DOUBLE) AS max
FROM listings
