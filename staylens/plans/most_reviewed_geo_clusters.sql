WITH t AS (SELECT id, name, latitude, longitude, number_of_reviews FROM listings
           ORDER BY number_of_reviews DESC, id LIMIT 1000)
SELECT CAST(floor(latitude / 0.05e0) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.05e0) AS BIGINT) AS cell_lon,
       CAST(count(*) AS BIGINT) AS count, avg(latitude) AS latitude, avg(longitude) AS longitude,
       arg_max_null(name, (number_of_reviews, -id)) AS label
FROM t WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
