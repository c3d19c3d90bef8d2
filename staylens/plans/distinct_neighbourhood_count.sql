SELECT CAST(count(DISTINCT neighbourhood) AS BIGINT) AS n FROM listings
