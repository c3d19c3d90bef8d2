SELECT id, any_value(listing_id) AS listing_id, CAST(count(*) AS BIGINT) AS copies FROM reviews GROUP BY id HAVING count(*) > 1
