-- Monthly closed-listing volume and observed days.
WITH daily AS (
    SELECT approval_date, COUNT(listing_id) AS volume, CAST(COUNT(*) FILTER (WHERE is_manual) AS BIGINT) AS manual_volume
    FROM loan_listings
    WHERE is_active = false AND approval_date BETWEEN DATE '2017-01-01' AND DATE '2024-06-14'
    GROUP BY approval_date
)
SELECT CAST(date_trunc('month', approval_date) AS DATE) AS month_start,
           CAST(SUM(volume) AS BIGINT) AS month_volume,
           CAST(SUM(manual_volume) AS BIGINT) AS manual_month_volume,
           COUNT(*) AS observed_days
    FROM daily GROUP BY 1
