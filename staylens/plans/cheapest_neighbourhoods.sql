SELECT CAST(row_number() OVER (ORDER BY price, neighbourhood) AS INTEGER) AS rank, neighbourhood, price
FROM (SELECT neighbourhood, CAST(avg(price) AS DOUBLE) AS price FROM listings
      WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood) AS m
ORDER BY price, neighbourhood LIMIT 10
