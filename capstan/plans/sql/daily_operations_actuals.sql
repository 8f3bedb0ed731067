-- Daily volume, manual volume, calls and decisions, combined by date.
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
)
SELECT COALESCE(v.approval_date, c.call_date, d.submit_date) AS date,
       v.volume, v.manual_volume, c.calls, d.decisions
FROM daily v
FULL OUTER JOIN calls c ON v.approval_date = c.call_date
FULL OUTER JOIN decisions d ON COALESCE(v.approval_date, c.call_date) = d.submit_date
