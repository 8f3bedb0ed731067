-- Horizon-day volume spread by mean weekday shares, rescaled as p * (2 - S).
WITH daily AS (
    SELECT approval_date, COUNT(listing_id) AS volume, CAST(COUNT(*) FILTER (WHERE is_manual) AS BIGINT) AS manual_volume
    FROM loan_listings
    WHERE is_active = false AND approval_date BETWEEN DATE '2017-01-01' AND DATE '2024-06-14'
    GROUP BY approval_date
), share AS (
    SELECT approval_date, CAST(date_trunc('month', approval_date) AS DATE) AS month_start,
           COUNT(*) OVER (PARTITION BY date_trunc('month', approval_date)) AS observed_days,
           strftime(approval_date, '%a') AS weekday, volume,
           volume / SUM(volume) OVER (PARTITION BY date_trunc('month', approval_date)) AS daily_share
    FROM daily
    WHERE approval_date < DATE '2024-06-01'
), plan AS (
    SELECT month_start, CAST(SUM(kpi_value) AS DOUBLE) AS plan_volume
    FROM plan_forecasts
    WHERE is_current AND kpi_category = 'gross TILA #'
    GROUP BY month_start
), rate AS (
    SELECT CAST(m.latest - INTERVAL 28 DAY AS DATE) AS window_start, m.latest AS window_end,
           COUNT(d.approval_date) AS days,
           AVG(CAST(d.manual_volume AS DOUBLE) / d.volume) AS manual_rate
    FROM (SELECT MAX(approval_date) AS latest FROM daily) m
    LEFT JOIN daily d ON d.approval_date >= m.latest - INTERVAL 28 DAY AND d.approval_date < m.latest
    GROUP BY m.latest
), cal AS (
    SELECT CAST(t.d AS DATE) AS date
    FROM range(TIMESTAMP '2024-08-01', TIMESTAMP '2024-11-01', INTERVAL 1 DAY) t(d)
), horizon AS (
    SELECT date, CAST(dayofmonth(last_day(date)) AS INTEGER) AS days_in_month,
           strftime(date, '%a') AS weekday, CAST(date_trunc('month', date) AS DATE) AS month_start,
           date - CAST((isodow(date) + 1) % 7 AS INTEGER) AS week_start,
           CAST(weekofyear(date + 2) AS INTEGER) AS week
    FROM cal
), alloc AS (
    SELECT h.*, plan.plan_volume, base.base_share,
           SUM(base.base_share) OVER (PARTITION BY h.month_start) AS s,
           COUNT(*) OVER (PARTITION BY h.week_start) AS days_in_week
    FROM horizon h
    LEFT JOIN plan USING (month_start)
    LEFT JOIN (SELECT weekday, AVG(daily_share) AS base_share FROM share GROUP BY weekday) base USING (weekday)
)
SELECT date, month_start, weekday, plan_volume, base_share, base_share * (2 - s) AS daily_share,
       plan_volume * (base_share * (2 - s)) AS daily_volume, rate.manual_rate,
       plan_volume * (base_share * (2 - s)) * rate.manual_rate AS manual_volume
FROM alloc, rate
