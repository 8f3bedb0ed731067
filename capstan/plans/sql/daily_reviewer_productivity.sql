-- Listings per full-load reviewer for each review day.
WITH load AS (
    SELECT CAST(review_ts AS DATE) AS review_date, reviewer, COUNT(DISTINCT listing_id) AS listings
    FROM second_reviews
    WHERE reviewer IS NOT NULL
      AND CAST(review_ts AS DATE) BETWEEN DATE '2023-12-15' AND DATE '2024-06-13'
    GROUP BY 1, 2
    HAVING COUNT(DISTINCT listing_id) > 10
)
SELECT review_date, COUNT(*) AS reviewers, CAST(SUM(listings) AS BIGINT) AS listings,
       SUM(listings)::DOUBLE / COUNT(*) AS listings_per_reviewer
FROM load GROUP BY review_date
