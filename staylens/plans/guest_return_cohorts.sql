WITH y AS (
  SELECT DISTINCT reviewer_id,
         CAST(year(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
                        THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS year
  FROM reviews WHERE reviewer_id IS NOT NULL
), c AS (
  SELECT reviewer_id, year, min(year) OVER (PARTITION BY reviewer_id) AS cohort FROM y WHERE year IS NOT NULL
), s AS (
  SELECT cohort, count(DISTINCT reviewer_id) AS cohort_guests FROM c GROUP BY cohort
)
SELECT c.cohort, c.year - c.cohort AS years_later, CAST(s.cohort_guests AS BIGINT) AS cohort_guests,
       CAST(count(*) AS BIGINT) AS guests, 100.0e0 * count(*) / s.cohort_guests AS percent
FROM c JOIN s ON c.cohort = s.cohort GROUP BY c.cohort, years_later, s.cohort_guests
