SELECT id, host_id,
       CASE WHEN regexp_full_match(host_since, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(host_since, '%Y-%m-%d') AS DATE) END AS host_since
FROM listing_details
