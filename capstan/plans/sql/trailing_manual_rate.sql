-- Unweighted mean daily manual share over the 28 days before the latest approval day.
WITH daily AS (
    SELECT approval_date, COUNT(listing_id) AS volume, CAST(COUNT(*) FILTER (WHERE is_manual) AS BIGINT) AS manual_volume
    FROM loan_listings
    WHERE is_active = false AND approval_date BETWEEN DATE '2017-01-01' AND DATE '2024-06-14'
    GROUP BY approval_date
)
SELECT CAST(m.latest - INTERVAL 28 DAY AS DATE) AS window_start, m.latest AS window_end,
           COUNT(d.approval_date) AS days,
           AVG(CAST(d.manual_volume AS DOUBLE) / d.volume) AS manual_rate
    FROM (SELECT MAX(approval_date) AS latest FROM daily) m
    LEFT JOIN daily d ON d.approval_date >= m.latest - INTERVAL 28 DAY AND d.approval_date < m.latest
    GROUP BY m.latest
