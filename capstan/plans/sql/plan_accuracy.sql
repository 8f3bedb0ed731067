-- Each plan batch's monthly gross approvals against the closed-listing volume of completed months.
WITH daily AS (
    SELECT approval_date, COUNT(listing_id) AS volume
    FROM loan_listings
    WHERE is_active = false AND approval_date BETWEEN DATE '2017-01-01' AND DATE '2024-06-14'
    GROUP BY approval_date
), months AS (
    SELECT CAST(date_trunc('month', approval_date) AS DATE) AS month_start,
           CAST(SUM(volume) AS BIGINT) AS actual_volume
    FROM daily GROUP BY 1
), plans AS (
    SELECT batch_id, month_start, CAST(SUM(kpi_value) AS DOUBLE) AS plan_volume
    FROM plan_forecasts
    WHERE kpi_category = 'gross TILA #' AND month_start < DATE '2024-06-01'
    GROUP BY batch_id, month_start
)
SELECT p.batch_id, p.month_start, p.plan_volume, m.actual_volume,
       p.plan_volume - m.actual_volume AS error,
       abs(p.plan_volume - m.actual_volume) / NULLIF(m.actual_volume, 0) AS abs_pct_error
FROM plans p LEFT JOIN months m USING (month_start)
