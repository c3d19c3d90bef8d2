WITH k AS (
  SELECT neighbourhood, CAST(row_number() OVER (ORDER BY neighbourhood) - 1 AS BIGINT) AS neighbourhood_id
  FROM (SELECT DISTINCT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL) AS n
), ratings AS (
  SELECT r.reviewer_id AS u, k.neighbourhood AS name, count(*) AS rating
  FROM reviews AS r
  JOIN listings AS l ON r.listing_id = l.id
  JOIN k ON l.neighbourhood = k.neighbourhood
  WHERE r.reviewer_id IS NOT NULL AND r.reviewer_name IS NOT NULL
  GROUP BY r.reviewer_id, k.neighbourhood
), names AS (
  SELECT reviewer_id,
         arg_max(reviewer_name, (d IS NOT NULL, coalesce(d, DATE '1970-01-01'), reviewer_name)) AS reviewer_name
  FROM (SELECT reviewer_id, reviewer_name,
               CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
                    THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
        FROM reviews WHERE reviewer_id IS NOT NULL AND reviewer_name IS NOT NULL) AS x
  GROUP BY reviewer_id
), ranked AS (
  SELECT u, name, row_number() OVER (PARTITION BY u ORDER BY rating DESC, name) AS pos FROM ratings
)
SELECT ranked.u AS "reviewerId", coalesce(names.reviewer_name, 'empty') AS "reviewerName",
       list(name ORDER BY pos) AS "neighbourhoodNames"
FROM ranked LEFT JOIN names ON ranked.u = names.reviewer_id
WHERE pos <= 5
GROUP BY ranked.u, names.reviewer_name
