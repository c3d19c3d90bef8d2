SELECT r.listing_id, r.id, r.date, r.reviewer_id FROM reviews AS r
WHERE NOT EXISTS (SELECT 1 FROM listings AS l WHERE l.id = r.listing_id)
