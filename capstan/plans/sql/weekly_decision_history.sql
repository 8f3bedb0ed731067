-- Decisions per Saturday-to-Friday week.
WITH daily AS (
    SELECT submit_date, COUNT(DISTINCT listing_id) AS listings, COUNT(DISTINCT decision_id) AS decisions
    FROM review_decisions
    WHERE submission_type IN ('Approval Review', 'Cancellation Review', 'Escalation Review')
      AND submit_date <= DATE '2024-06-14'
    GROUP BY submit_date
), weeks AS (
    SELECT submit_date - CAST((isodow(submit_date) + 1) % 7 AS INTEGER) AS week_start, decisions
    FROM daily
)
SELECT week_start, CAST(weekofyear(week_start + 2) AS INTEGER) AS week,
       CAST(SUM(decisions) AS BIGINT) AS decisions, COUNT(*) AS days,
       CASE WHEN COUNT(*) < 7 THEN 1 ELSE 0 END AS is_partial_week
FROM weeks GROUP BY week_start
