-- Each day's share of its month's closed-listing volume, complete months only.
WITH daily AS (
    SELECT approval_date, COUNT(listing_id) AS volume, CAST(COUNT(*) FILTER (WHERE is_manual) AS BIGINT) AS manual_volume
    FROM loan_listings
    WHERE is_active = false AND approval_date BETWEEN DATE '2017-01-01' AND DATE '2024-06-14'
    GROUP BY approval_date
)
SELECT approval_date, CAST(date_trunc('month', approval_date) AS DATE) AS month_start,
           COUNT(*) OVER (PARTITION BY date_trunc('month', approval_date)) AS observed_days,
           strftime(approval_date, '%a') AS weekday, volume,
           volume / SUM(volume) OVER (PARTITION BY date_trunc('month', approval_date)) AS daily_share
    FROM daily
    WHERE approval_date < DATE '2024-06-01'
