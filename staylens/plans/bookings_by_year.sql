SELECT year, CAST(count(*) AS BIGINT) AS reviews, CAST(2 * count(*) AS BIGINT) AS bookings
FROM (SELECT CAST(year(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
                           THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS year
      FROM reviews) AS r
WHERE year IS NOT NULL GROUP BY year
