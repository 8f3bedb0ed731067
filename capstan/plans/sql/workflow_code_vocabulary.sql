-- Codes of the first training by name, then those that newly closed listings add.
WITH found AS (
    SELECT listing_id, code, 1 AS training FROM dialer_training
    UNION ALL
    SELECT listing_id, code, 2 FROM listing_workflows
    WHERE listing_id IN (SELECT listing_id FROM loan_listings WHERE is_active = false)
), codes AS (
    SELECT code, min(training) AS first_training, count(DISTINCT listing_id) AS listings
    FROM found WHERE code IS NOT NULL GROUP BY code
)
SELECT code, CAST(row_number() OVER (ORDER BY first_training, encode(code)) - 1 AS INTEGER) AS position,
       first_training, listings
FROM codes
