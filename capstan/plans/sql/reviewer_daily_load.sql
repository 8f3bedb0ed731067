-- Reviewer days with more than 10 distinct listings over the 182 days before the run day.
SELECT CAST(review_ts AS DATE) AS review_date, reviewer, COUNT(DISTINCT listing_id) AS listings
    FROM second_reviews
    WHERE reviewer IS NOT NULL
      AND CAST(review_ts AS DATE) BETWEEN DATE '2023-12-15' AND DATE '2024-06-13'
    GROUP BY 1, 2
    HAVING COUNT(DISTINCT listing_id) > 10
