SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(16 AS INTEGER) AS n_columns,
       ['id', 'name', 'host_id', 'host_name', 'neighbourhood_group', 'neighbourhood', 'latitude', 'longitude', 'room_type', 'price', 'minimum_nights', 'number_of_reviews', 'last_review', 'reviews_per_month', 'calculated_host_listings_count', 'availability_365'] AS column_names,
       CAST(count(*) FILTER (WHERE id IS NULL)
         + count(*) FILTER (WHERE name IS NULL)
         + count(*) FILTER (WHERE host_id IS NULL)
         + count(*) FILTER (WHERE host_name IS NULL)
         + count(*) FILTER (WHERE neighbourhood_group IS NULL)
         + count(*) FILTER (WHERE neighbourhood IS NULL)
         + count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude))
         + count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude))
         + count(*) FILTER (WHERE room_type IS NULL)
         + count(*) FILTER (WHERE price IS NULL)
         + count(*) FILTER (WHERE minimum_nights IS NULL)
         + count(*) FILTER (WHERE number_of_reviews IS NULL)
         + count(*) FILTER (WHERE last_review IS NULL)
         + count(*) FILTER (WHERE reviews_per_month IS NULL OR isnan(reviews_per_month))
         + count(*) FILTER (WHERE calculated_host_listings_count IS NULL)
         + count(*) FILTER (WHERE availability_365 IS NULL) AS BIGINT) AS missing_cells
FROM listings
