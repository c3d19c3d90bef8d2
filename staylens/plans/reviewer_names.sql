WITH r AS (
  SELECT reviewer_id, reviewer_name,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
  FROM reviews
  WHERE reviewer_id IS NOT NULL AND reviewer_name IS NOT NULL
)
SELECT reviewer_id,
       arg_max(reviewer_name, (d IS NOT NULL, coalesce(d, DATE '1970-01-01'), reviewer_name)) AS reviewer_name
FROM r GROUP BY reviewer_id
