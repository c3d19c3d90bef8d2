SELECT id, listing_id, review_date, strftime(review_date, '%Y-%m') AS month_year,
       CAST(year(review_date) AS INTEGER) AS year, CAST(month(review_date) AS INTEGER) AS month
FROM (SELECT id, listing_id,
             CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
                  THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS review_date
      FROM reviews) AS r
