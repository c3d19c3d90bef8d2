SELECT neighbourhood, CAST(avg(price) AS DOUBLE) AS price FROM listings
WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
