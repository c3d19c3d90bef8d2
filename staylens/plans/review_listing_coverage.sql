WITH p AS (
  SELECT listing_id, count(DISTINCT id) AS present,
         max(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
                  THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS last_present
  FROM reviews GROUP BY listing_id
)
SELECT l.id, l.number_of_reviews AS reported, CAST(coalesce(p.present, 0) AS BIGINT) AS present,
       CASE WHEN regexp_full_match(l.last_review, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(l.last_review, '%Y-%m-%d') AS DATE) END AS last_reported,
       p.last_present
FROM listings AS l LEFT JOIN p ON l.id = p.listing_id
