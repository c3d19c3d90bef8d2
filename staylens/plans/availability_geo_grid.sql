SELECT CAST(floor(latitude / 0.01e0) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01e0) AS BIGINT) AS cell_lon,
       CAST(count(*) AS BIGINT) AS count, CAST(avg(availability_365) AS DOUBLE) AS mean_availability
FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
