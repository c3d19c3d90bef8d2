SELECT CAST(row_number() OVER (ORDER BY price DESC, id) AS INTEGER) AS rank, id, name, neighbourhood, room_type, price
FROM listings ORDER BY price DESC, id LIMIT 10
