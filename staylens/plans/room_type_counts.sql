SELECT room_type, CAST(count(*) AS BIGINT) AS count FROM listings WHERE room_type IS NOT NULL GROUP BY room_type
