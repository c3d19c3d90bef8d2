SELECT host_id, CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT neighbourhood) AS BIGINT) AS districts,
       CAST(avg(price) AS DOUBLE) AS mean_price, max(calculated_host_listings_count) AS reported_listings
FROM listings GROUP BY host_id
