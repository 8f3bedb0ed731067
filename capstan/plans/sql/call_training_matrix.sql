-- Call-model training rows: days with both closed-listing volume and answered calls.
WITH daily AS (
    SELECT approval_date, COUNT(listing_id) AS volume, CAST(COUNT(*) FILTER (WHERE is_manual) AS BIGINT) AS manual_volume
    FROM loan_listings
    WHERE is_active = false AND approval_date BETWEEN DATE '2017-01-01' AND DATE '2024-06-14'
    GROUP BY approval_date
), calls AS (
    SELECT call_date, COUNT(DISTINCT call_id) AS calls
    FROM skill_calls
    WHERE skill = 'Verification Active Answer' AND call_date <= DATE '2024-06-14'
    GROUP BY call_date
), months AS (
    SELECT CAST(date_trunc('month', approval_date) AS DATE) AS month_start,
           CAST(SUM(volume) AS BIGINT) AS month_volume,
           CAST(SUM(manual_volume) AS BIGINT) AS manual_month_volume,
           COUNT(*) AS observed_days
    FROM daily GROUP BY 1
)
SELECT v.approval_date AS date, v.volume, m.observed_days,
       CASE WHEN isodow(v.approval_date) = 1 THEN 1 ELSE 0 END AS is_mon,
           CASE WHEN isodow(v.approval_date) = 6 THEN 1 ELSE 0 END AS is_sat,
           CASE WHEN isodow(v.approval_date) = 7 THEN 1 ELSE 0 END AS is_sun,
           CASE WHEN isodow(v.approval_date) = 4 THEN 1 ELSE 0 END AS is_thu,
           CASE WHEN isodow(v.approval_date) = 2 THEN 1 ELSE 0 END AS is_tue,
           CASE WHEN isodow(v.approval_date) = 3 THEN 1 ELSE 0 END AS is_wed,
       c.calls
FROM daily v
JOIN calls c ON v.approval_date = c.call_date
JOIN months m ON CAST(date_trunc('month', v.approval_date) AS DATE) = m.month_start
