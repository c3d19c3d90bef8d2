SELECT CAST(row_number() OVER (ORDER BY number_of_reviews DESC, id) AS INTEGER) AS rank,
       id, name, latitude, longitude, number_of_reviews
FROM listings ORDER BY number_of_reviews DESC, id LIMIT 1000
