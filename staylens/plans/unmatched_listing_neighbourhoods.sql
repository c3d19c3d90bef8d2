WITH names AS (SELECT DISTINCT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL),
u AS (
  SELECT neighbourhood, count(*) AS listings FROM listings AS l
  WHERE l.neighbourhood IS NULL OR l.neighbourhood NOT IN (SELECT neighbourhood FROM names)
  GROUP BY neighbourhood
)
SELECT neighbourhood, CAST(listings AS BIGINT) AS listings,
       coalesce(lower(regexp_replace(neighbourhood, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
                IN (SELECT lower(regexp_replace(neighbourhood, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) FROM names), false)
       AS matches_ignoring_case_and_space
FROM u
