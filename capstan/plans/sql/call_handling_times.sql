WITH calls AS (
  SELECT DISTINCT call_id, skill, duration_sec FROM skill_calls WHERE call_date <= DATE '2024-06-14'
)
SELECT skill, count(*) AS calls, count(duration_sec) AS timed_calls, sum(duration_sec) / 3600 AS total_hours,
       avg(duration_sec) AS mean_sec, quantile_cont(duration_sec, 0.25) AS q1_sec, quantile_cont(duration_sec, 0.5) AS median_sec,
       quantile_cont(duration_sec, 0.75) AS q3_sec, quantile_cont(duration_sec, 0.95) AS p95_sec, max(duration_sec) AS max_sec
FROM calls GROUP BY skill
