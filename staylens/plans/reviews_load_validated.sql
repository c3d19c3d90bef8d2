SELECT listing_id, date, reviewer_id, reviewer_name FROM reviews
WHERE reviewer_id IS NOT NULL AND reviewer_name IS NOT NULL
