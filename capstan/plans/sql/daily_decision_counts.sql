-- Distinct reviewed listings and decisions per day for the three review types.
SELECT submit_date, COUNT(DISTINCT listing_id) AS listings, COUNT(DISTINCT decision_id) AS decisions
    FROM review_decisions
    WHERE submission_type IN ('Approval Review', 'Cancellation Review', 'Escalation Review')
      AND submit_date <= DATE '2024-06-14'
    GROUP BY submit_date
