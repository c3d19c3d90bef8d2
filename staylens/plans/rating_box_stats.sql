WITH v AS (SELECT review_scores_rating AS x FROM listing_details
           WHERE review_scores_rating IS NOT NULL AND NOT isnan(review_scores_rating)),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v),
w AS (
  SELECT q.q1, q.median, q.q3,
         least((SELECT min(x) FROM v WHERE x >= q.q1 - 1.5e0 * (q.q3 - q.q1)), q.q1) AS whisker_lo,
         greatest((SELECT max(x) FROM v WHERE x <= q.q3 + 1.5e0 * (q.q3 - q.q1)), q.q3) AS whisker_hi
  FROM q
)
SELECT CAST(q1 AS DOUBLE) AS q1, CAST(median AS DOUBLE) AS median, CAST(q3 AS DOUBLE) AS q3,
       CAST(whisker_lo AS DOUBLE) AS whisker_lo, CAST(whisker_hi AS DOUBLE) AS whisker_hi,
       CAST((SELECT count(*) FROM v WHERE x < w.whisker_lo OR x > w.whisker_hi) AS BIGINT) AS n_outliers
FROM w
