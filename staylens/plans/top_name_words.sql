SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, CAST(count(*) AS BIGINT) AS count
      FROM (SELECT unnest(list_filter(regexp_split_to_array(lower(name), '[\s\p{Z}]+'), lambda x: x <> '')) AS word
            FROM listings WHERE name IS NOT NULL) AS t GROUP BY word) AS c
ORDER BY count DESC, word LIMIT 25
