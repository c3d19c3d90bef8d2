SELECT neighbourhood, CAST(count(*) AS BIGINT) AS listings, CAST(avg(price) AS DOUBLE) AS price
FROM (SELECT neighbourhood, price FROM listings ORDER BY price DESC, id LIMIT 10) AS t
GROUP BY neighbourhood
