WITH w AS (
  SELECT regexp_extract_all(lower(name), '[\p{L}\p{M}\p{Nd}_]+') AS words FROM listings WHERE name IS NOT NULL
), p AS (
  SELECT unnest(words[1:-2]) AS a, unnest(words[2:]) AS b FROM w WHERE len(words) > 1
), c AS (
  SELECT a, b, count(*) AS n, sum(count(*)) OVER (PARTITION BY a) AS na, sum(count(*)) OVER (PARTITION BY b) AS nb,
         sum(count(*)) OVER () AS total
  FROM p GROUP BY a, b
), t AS (
  SELECT a, b, n, unnest([n, na - n, nb - n, total - na - nb + n]) AS observed,
         unnest([na, na, total - na, total - na]) * unnest([nb, total - nb, nb, total - nb])::DOUBLE / total AS expected
  FROM c WHERE n * total > na * nb
), g AS (
  SELECT a, b, n, 2 * sum(CASE WHEN observed > 0 THEN observed * ln(observed / expected) ELSE 0 END) AS score FROM t GROUP BY a, b, n
)
SELECT a || ' ' || b AS phrase, CAST(n AS BIGINT) AS count, score FROM g
WHERE score >= 30 AND NOT regexp_full_match(a, '\p{Nd}+') AND NOT regexp_full_match(b, '\p{Nd}+')
  AND a NOT IN ('a', 'an', 'and', 'for', 'in', 'of', 'the', 'to', 'with')
  AND b NOT IN ('a', 'an', 'and', 'for', 'in', 'of', 'the', 'to', 'with')
