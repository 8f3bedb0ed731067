-- Horizon-day calls from weekday call-to-volume ratios, with weekday and weekend bands.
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
), decisions AS (
    SELECT submit_date, COUNT(DISTINCT listing_id) AS listings, COUNT(DISTINCT decision_id) AS decisions
    FROM review_decisions
    WHERE submission_type IN ('Approval Review', 'Cancellation Review', 'Escalation Review')
      AND submit_date <= DATE '2024-06-14'
    GROUP BY submit_date
), months AS (
    SELECT CAST(date_trunc('month', approval_date) AS DATE) AS month_start,
           CAST(SUM(volume) AS BIGINT) AS month_volume,
           CAST(SUM(manual_volume) AS BIGINT) AS manual_month_volume,
           COUNT(*) AS observed_days
    FROM daily GROUP BY 1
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
), load AS (
    SELECT CAST(review_ts AS DATE) AS review_date, reviewer, COUNT(DISTINCT listing_id) AS listings
    FROM second_reviews
    WHERE reviewer IS NOT NULL
      AND CAST(review_ts AS DATE) BETWEEN DATE '2023-12-15' AND DATE '2024-06-13'
    GROUP BY 1, 2
    HAVING COUNT(DISTINCT listing_id) > 10
), prod AS (
    SELECT AVG(listings_per_reviewer) FILTER (WHERE isodow(review_date) <= 5) AS productivity,
           COUNT(*) FILTER (WHERE isodow(review_date) <= 5) AS days
    FROM (SELECT review_date, SUM(listings)::DOUBLE / COUNT(*) AS listings_per_reviewer
          FROM load GROUP BY review_date) p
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
), call_ratio AS (
    SELECT strftime(v.approval_date, '%a') AS weekday,
           SUM(c.calls)::DOUBLE / SUM(v.volume)::DOUBLE AS call_ratio
    FROM daily v JOIN calls c ON v.approval_date = c.call_date
    GROUP BY 1
), decision_ratio AS (
    SELECT strftime(v.approval_date, '%a') AS weekday,
           SUM(d.decisions)::DOUBLE / NULLIF(SUM(v.manual_volume), 0)::DOUBLE AS decision_ratio
    FROM daily v JOIN decisions d ON v.approval_date = d.submit_date
    GROUP BY 1
), volume AS (
    SELECT a.*, base_share * (2 - s) AS daily_share,
           plan_volume * (base_share * (2 - s)) AS daily_volume, rate.manual_rate,
           plan_volume * (base_share * (2 - s)) * rate.manual_rate AS manual_volume
    FROM alloc a, rate
), predicted AS (
    SELECT v.*, v.daily_volume * cr.call_ratio AS calls,
           v.manual_volume * dr.decision_ratio AS decisions, prod.productivity
    FROM volume v
    LEFT JOIN call_ratio cr USING (weekday)
    LEFT JOIN decision_ratio dr USING (weekday), prod
), spread AS (
    SELECT p.*,
           STDDEV_SAMP(calls) OVER (PARTITION BY weekday IN ('Sat', 'Sun')) AS s_calls,
           SUM(decisions) OVER (PARTITION BY week_start) AS weekly_decisions
    FROM predicted p
), plan_days AS (
    SELECT date, days_in_month, weekday, month_start, plan_volume, daily_share, daily_volume,
           manual_rate, manual_volume, calls,
           CASE WHEN calls - 1.64 * s_calls < 0 THEN 0.0 ELSE calls - 1.64 * s_calls END AS calls_lower,
           calls + 1.64 * s_calls AS calls_upper,
           decisions, productivity,
           round_even(decisions / NULLIF(productivity, 0), 0) AS daily_staff,
           week, weekly_decisions, days_in_week,
           round_even(weekly_decisions / NULLIF(productivity, 0) / 5.0, 0) AS weekly_staff,
           CASE WHEN days_in_week < 7 THEN 1 ELSE 0 END AS is_partial_week,
           (SELECT MAX(batch_id) FROM plan_forecasts WHERE is_current) AS batch_id,
           DATE '2024-06-14' AS published_date
    FROM spread
)
SELECT date, weekday, daily_volume, calls, calls_lower, calls_upper FROM plan_days
