SELECT CAST(row_number() OVER (ORDER BY count DESC, neighbourhood) AS INTEGER) AS rank, neighbourhood, count
FROM (SELECT neighbourhood, CAST(count(*) AS BIGINT) AS count FROM listing_details
      WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood) AS c
ORDER BY count DESC, neighbourhood LIMIT 20
