-- Open listings ready to be called at the run time.
WITH eligible AS (
    SELECT l.*, a.total_attempts
    FROM loan_listings l
    LEFT JOIN (SELECT listing_id, SUM(attempts) AS total_attempts FROM call_attempts GROUP BY listing_id) a
      USING (listing_id)
    WHERE l.is_active AND l.screening_complete AND l.screening_flag = false
      AND l.doc_status = 'None'
      AND l.approval_date IS NOT NULL AND l.approval_date <= DATE '2024-06-14'
      AND date_diff('hour', date_trunc('hour', l.screened_at), TIMESTAMP '2024-06-14 12:00:00') >= 2
      AND (CAST(l.approval_date AS TIMESTAMP) >= TIMESTAMP '2024-06-07 12:30:00'
           OR (CAST(l.approval_date AS TIMESTAMP) >= TIMESTAMP '2024-05-16 12:30:00'
               AND (a.total_attempts IS NULL OR a.total_attempts < 2)))
)
SELECT listing_id, approval_date, amount, CAST(total_attempts AS BIGINT) AS total_attempts FROM eligible
