SELECT room_type, CAST(count(*) AS BIGINT) AS count, CAST(min(price) AS DOUBLE) AS min,
       CAST(quantile_cont(price, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(price, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(price, 0.75) AS DOUBLE) AS p75, CAST(max(price) AS DOUBLE) AS max
FROM listings WHERE room_type IS NOT NULL GROUP BY room_type
