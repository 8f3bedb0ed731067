WITH stored AS (
  SELECT 'skill_calls' AS table_name, 'skill' AS column_name, skill AS stored_value FROM skill_calls
  UNION ALL SELECT 'review_decisions' AS table_name, 'submission_type' AS column_name, submission_type AS stored_value FROM review_decisions
  UNION ALL SELECT 'loan_listings' AS table_name, 'doc_status' AS column_name, doc_status AS stored_value FROM loan_listings
  UNION ALL SELECT 'plan_forecasts' AS table_name, 'kpi_category' AS column_name, kpi_category AS stored_value FROM plan_forecasts
  UNION ALL SELECT 'listing_workflows' AS table_name, 'code' AS column_name, code AS stored_value FROM listing_workflows
  UNION ALL SELECT 'dialer_training' AS table_name, 'code' AS column_name, code AS stored_value FROM dialer_training
), codes AS (
  SELECT unnest([
    'ADDR', 'BANK', 'BANK-ST', 'BANK-TR', 'CRED', 'DEBT', 'EMAIL', 'EMP', 'EMP-CALL', 'EMP-SE', 'EMP-TR', 'ID',
    'ID-PHOTO', 'INC', 'INC-SE-Y1', 'INC-SE-Y2', 'INC-TR', 'LIC', 'MIL', 'OWN', 'PHONE', 'RES', 'SANC', 'SSN',
    'TAX', 'TAX-TR', 'UTIL']) AS filter_value
), filters AS (
  SELECT 'skill_calls' AS table_name, unnest(['Verification Active Answer']) AS filter_value
  UNION ALL SELECT 'review_decisions' AS table_name, unnest(['Approval Review', 'Cancellation Review', 'Escalation Review']) AS filter_value
  UNION ALL SELECT 'loan_listings' AS table_name, unnest(['None']) AS filter_value
  UNION ALL SELECT 'plan_forecasts' AS table_name, unnest(['gross TILA #']) AS filter_value
  UNION ALL SELECT 'listing_workflows', filter_value FROM codes
  UNION ALL SELECT 'dialer_training', filter_value FROM codes
)
SELECT table_name, column_name, filter_value, stored_value, count(*) AS row_count, filter_value = stored_value AS is_exact
FROM stored JOIN filters USING (table_name)
WHERE rtrim(translate(stored_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
    = rtrim(translate(filter_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
GROUP BY ALL
