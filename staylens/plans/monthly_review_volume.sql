SELECT strftime(d, '%Y-%m') AS month_year, CAST(count(*) AS BIGINT) AS reviews
FROM (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
                  THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
      FROM reviews) AS r
WHERE d IS NOT NULL GROUP BY 1
