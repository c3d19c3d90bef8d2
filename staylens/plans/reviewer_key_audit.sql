SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE reviewer_id IS NULL) AS BIGINT) AS n_null,
       CAST(0 AS BIGINT) AS n_nan,
       CAST(count(*) FILTER (WHERE trim(CAST(reviewer_id AS VARCHAR)) = '') AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE reviewer_id IS NOT NULL AND reviewer_name IS NOT NULL) AS BIGINT) AS n_complete
FROM reviews
