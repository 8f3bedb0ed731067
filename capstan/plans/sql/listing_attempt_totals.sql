-- Dialer attempts per listing; never-called listings have 0 rows and NULL attempts.
SELECT l.listing_id, COALESCE(a.attempt_rows, 0) AS attempt_rows, a.total_attempts
FROM loan_listings l
LEFT JOIN (SELECT listing_id, COUNT(*) AS attempt_rows, CAST(SUM(attempts) AS BIGINT) AS total_attempts
           FROM call_attempts GROUP BY listing_id) a
  USING (listing_id)
