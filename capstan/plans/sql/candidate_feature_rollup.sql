-- Scoring features of the eligible listings, in the training rollup's column order.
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
), flags AS (
    SELECT e.listing_id,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'ADDR' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_addr,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'BANK' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_bank,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'BANK-ST' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_bank_st,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'BANK-TR' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_bank_tr,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'CRED' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_cred,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'DEBT' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_debt,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'EMAIL' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_email,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'EMP' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_emp,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'EMP-CALL' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_emp_call,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'EMP-SE' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_emp_se,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'EMP-TR' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_emp_tr,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'ID' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_id,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'ID-PHOTO' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_id_photo,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'INC' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_inc,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'INC-SE-Y1' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_inc_se_y1,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'INC-SE-Y2' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_inc_se_y2,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'INC-TR' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_inc_tr,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'LIC' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_lic,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'MIL' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_mil,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'OWN' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_own,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'PHONE' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_phone,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'RES' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_res,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'SANC' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_sanc,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'SSN' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_ssn,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'TAX' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_tax,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'TAX-TR' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_tax_tr,
           CAST(COALESCE(MAX(CASE WHEN w.code = 'UTIL' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_util
    FROM eligible e LEFT JOIN listing_workflows w ON w.listing_id = e.listing_id
    GROUP BY e.listing_id
), features AS (
    SELECT e.listing_id,
           COALESCE(CAST(e.amount AS DOUBLE), 0) AS amount,
           COALESCE(CAST(e.apr AS DOUBLE), 0) AS apr,
           COALESCE(CAST(e.finance_charge AS DOUBLE), 0) AS finance_charge,
           COALESCE(CAST(e.monthly_payment AS DOUBLE), 0) AS monthly_payment,
           COALESCE(CAST(e.effective_yield AS DOUBLE), 0) AS effective_yield,
           COALESCE(CAST(e.estimated_loss AS DOUBLE), 0) AS estimated_loss,
           COALESCE(CAST(e.rating AS DOUBLE), 0) AS rating,
           COALESCE(CAST(e.total_workflows AS DOUBLE), 0) AS total_workflows,
           COALESCE(CAST(e.stated_income AS DOUBLE), 0) AS stated_income,
           COALESCE(CAST(e.verified_income AS DOUBLE), 0) AS verified_income,
           COALESCE(CAST(CAST(e.is_fraud AS INTEGER) AS DOUBLE), 0) AS is_fraud,
           COALESCE(CAST(CAST(e.is_pending AS INTEGER) AS DOUBLE), 0) AS is_pending,
           COALESCE(CAST(CAST(e.was_ever_pending AS INTEGER) AS DOUBLE), 0) AS was_ever_pending,
           COALESCE(CAST(CAST(e.is_prior_borrower AS INTEGER) AS DOUBLE), 0) AS is_prior_borrower,
           COALESCE(CAST(CAST(e.is_first_touch_on_time AS INTEGER) AS DOUBLE), 0) AS is_first_touch_on_time,
           COALESCE(CAST(CAST(e.has_legal_name AS INTEGER) AS DOUBLE), 0) AS has_legal_name,
           COALESCE(CAST(CAST(e.is_outbound_sale AS INTEGER) AS DOUBLE), 0) AS is_outbound_sale,
           f.n_addr, f.n_bank, f.n_bank_st, f.n_bank_tr, f.n_cred, f.n_debt, f.n_email, f.n_emp, f.n_emp_call, f.n_emp_se, f.n_emp_tr, f.n_id, f.n_id_photo, f.n_inc, f.n_inc_se_y1, f.n_inc_se_y2, f.n_inc_tr, f.n_lic, f.n_mil, f.n_own, f.n_phone, f.n_res, f.n_sanc, f.n_ssn, f.n_tax, f.n_tax_tr, f.n_util
    FROM eligible e JOIN flags f USING (listing_id)
)
SELECT * FROM features
