-- Origination rate of training listings by the total dialer attempts they received.
WITH training AS (
    SELECT listing_id, COALESCE(AVG(CAST(CAST(is_originated AS INTEGER) AS DOUBLE)), 0) AS label
    FROM dialer_training GROUP BY listing_id
), attempts AS (
    SELECT listing_id, SUM(attempts) AS total FROM call_attempts GROUP BY listing_id
)
SELECT CAST(COALESCE(a.total, 0) AS BIGINT) AS attempts, COUNT(*) AS listings,
       COUNT(*) FILTER (WHERE t.label = 1.0) AS originations, AVG(t.label) AS origination_rate
FROM training t LEFT JOIN attempts a USING (listing_id)
GROUP BY 1
