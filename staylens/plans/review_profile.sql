SELECT 'listing_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE listing_id IS NULL) AS BIGINT) AS missing, CAST(0 AS BIGINT) AS empty, CAST(count(DISTINCT listing_id) AS BIGINT) AS n_distinct FROM reviews
UNION ALL
SELECT 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS missing, CAST(0 AS BIGINT) AS empty, CAST(count(DISTINCT id) AS BIGINT) AS n_distinct FROM reviews
UNION ALL
SELECT 'date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE regexp_full_match(date, '[\s\p{Z}]*')) AS BIGINT) AS empty, CAST(count(DISTINCT date) AS BIGINT) AS n_distinct FROM reviews
UNION ALL
SELECT 'reviewer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE reviewer_id IS NULL) AS BIGINT) AS missing, CAST(0 AS BIGINT) AS empty, CAST(count(DISTINCT reviewer_id) AS BIGINT) AS n_distinct FROM reviews
UNION ALL
SELECT 'reviewer_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE reviewer_name IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE regexp_full_match(reviewer_name, '[\s\p{Z}]*')) AS BIGINT) AS empty, CAST(count(DISTINCT reviewer_name) AS BIGINT) AS n_distinct FROM reviews
UNION ALL
SELECT 'comments' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE comments IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE regexp_full_match(comments, '[\s\p{Z}]*')) AS BIGINT) AS empty, CAST(count(DISTINCT comments) AS BIGINT) AS n_distinct FROM reviews
