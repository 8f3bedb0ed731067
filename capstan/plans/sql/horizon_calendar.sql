WITH releases AS (
  SELECT batch_id, CAST(max(created_at) AS DATE) AS as_of FROM plan_forecasts GROUP BY batch_id
), days AS (
  SELECT batch_id, as_of, CAST(unnest(generate_series(
    date_trunc('month', as_of) + INTERVAL 2 MONTH, date_trunc('month', as_of) + INTERVAL 5 MONTH - INTERVAL 1 DAY,
    INTERVAL 1 DAY)) AS DATE) AS date
  FROM releases
), weeks AS (
  SELECT *, count(*) OVER (PARTITION BY batch_id, date - CAST((isodow(date) + 1) % 7 AS INTEGER)) AS days_in_week FROM days
)
SELECT batch_id, as_of, date, CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(day(last_day(date)) AS INTEGER) AS days_in_month, strftime(date, '%a') AS weekday,
       CAST(weekofyear(date + 2) AS INTEGER) AS week, days_in_week,
       CASE WHEN days_in_week < 7 THEN 1 ELSE 0 END AS is_partial_week
FROM weeks
