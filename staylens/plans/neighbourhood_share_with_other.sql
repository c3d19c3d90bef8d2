WITH c AS (
  SELECT neighbourhood, count(*) AS count FROM listings WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, neighbourhood) AS INTEGER) AS rank,
         neighbourhood AS label, CAST(count AS BIGINT) AS count
  FROM c ORDER BY count DESC, neighbourhood LIMIT 10
), total AS (SELECT sum(count) AS n FROM c)
SELECT rank, label, count, 100.0e0 * count / (SELECT n FROM total) AS percent FROM top
UNION ALL
SELECT 11, 'Other', CAST((SELECT n FROM total) - (SELECT coalesce(sum(count), 0) FROM top) AS BIGINT),
       100.0e0 * ((SELECT n FROM total) - (SELECT coalesce(sum(count), 0) FROM top)) / (SELECT n FROM total)
