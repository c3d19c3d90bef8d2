SELECT room_type, 100.0e0 * count(*) / (SELECT count(room_type) FROM listings) AS percent
FROM listings WHERE room_type IS NOT NULL GROUP BY room_type
