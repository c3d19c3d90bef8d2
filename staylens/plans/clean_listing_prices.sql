SELECT id,
       CASE WHEN regexp_full_match(p, '[+-]?\d+(\.\d+)?') THEN CAST(p AS DOUBLE) END AS price
FROM (SELECT id, regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS p
      FROM listing_details) AS d
