SELECT id, minimum_nights FROM listings WHERE minimum_nights > 0 AND minimum_nights <= 30
