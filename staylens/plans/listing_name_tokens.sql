SELECT id, CAST(pos - 1 AS INTEGER) AS pos, word
FROM (SELECT id, unnest(w) AS word, generate_subscripts(w, 1) AS pos
      FROM (SELECT id, list_filter(regexp_split_to_array(lower(name), '[\s\p{Z}]+'), lambda x: x <> '') AS w
            FROM listings WHERE name IS NOT NULL) AS s) AS t
