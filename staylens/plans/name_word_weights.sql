WITH w AS (
  SELECT unnest(regexp_extract_all(lower(name), '[\p{L}\p{M}\p{Nd}_]+')) AS word FROM listings WHERE name IS NOT NULL
), c AS (
  SELECT word, CAST(count(*) AS BIGINT) AS count FROM w
  WHERE NOT regexp_full_match(word, '\p{Nd}+') AND word NOT IN (__STOP_WORDS__)
  GROUP BY word ORDER BY count DESC, word LIMIT 200
)
SELECT word, count, count / (SELECT max(count) FROM c)::DOUBLE AS weight FROM c
