-- One row per training listing: attribute means, exact code counts and the mean label.
SELECT listing_id,
       COALESCE(AVG(CAST(amount AS DOUBLE)), 0) AS amount,
       COALESCE(AVG(CAST(apr AS DOUBLE)), 0) AS apr,
       COALESCE(AVG(CAST(finance_charge AS DOUBLE)), 0) AS finance_charge,
       COALESCE(AVG(CAST(monthly_payment AS DOUBLE)), 0) AS monthly_payment,
       COALESCE(AVG(CAST(effective_yield AS DOUBLE)), 0) AS effective_yield,
       COALESCE(AVG(CAST(estimated_loss AS DOUBLE)), 0) AS estimated_loss,
       COALESCE(AVG(CAST(rating AS DOUBLE)), 0) AS rating,
       COALESCE(AVG(CAST(total_workflows AS DOUBLE)), 0) AS total_workflows,
       COALESCE(AVG(CAST(stated_income AS DOUBLE)), 0) AS stated_income,
       COALESCE(AVG(CAST(verified_income AS DOUBLE)), 0) AS verified_income,
       COALESCE(AVG(CAST(CAST(is_fraud AS INTEGER) AS DOUBLE)), 0) AS is_fraud,
       COALESCE(AVG(CAST(CAST(is_pending AS INTEGER) AS DOUBLE)), 0) AS is_pending,
       COALESCE(AVG(CAST(CAST(was_ever_pending AS INTEGER) AS DOUBLE)), 0) AS was_ever_pending,
       COALESCE(AVG(CAST(CAST(is_prior_borrower AS INTEGER) AS DOUBLE)), 0) AS is_prior_borrower,
       COALESCE(AVG(CAST(CAST(is_first_touch_on_time AS INTEGER) AS DOUBLE)), 0) AS is_first_touch_on_time,
       COALESCE(AVG(CAST(CAST(has_legal_name AS INTEGER) AS DOUBLE)), 0) AS has_legal_name,
       COALESCE(AVG(CAST(CAST(is_outbound_sale AS INTEGER) AS DOUBLE)), 0) AS is_outbound_sale,
       COUNT(*) FILTER (WHERE code = 'ADDR') AS n_addr,
       COUNT(*) FILTER (WHERE code = 'BANK') AS n_bank,
       COUNT(*) FILTER (WHERE code = 'BANK-ST') AS n_bank_st,
       COUNT(*) FILTER (WHERE code = 'BANK-TR') AS n_bank_tr,
       COUNT(*) FILTER (WHERE code = 'CRED') AS n_cred,
       COUNT(*) FILTER (WHERE code = 'DEBT') AS n_debt,
       COUNT(*) FILTER (WHERE code = 'EMAIL') AS n_email,
       COUNT(*) FILTER (WHERE code = 'EMP') AS n_emp,
       COUNT(*) FILTER (WHERE code = 'EMP-CALL') AS n_emp_call,
       COUNT(*) FILTER (WHERE code = 'EMP-SE') AS n_emp_se,
       COUNT(*) FILTER (WHERE code = 'EMP-TR') AS n_emp_tr,
       COUNT(*) FILTER (WHERE code = 'ID') AS n_id,
       COUNT(*) FILTER (WHERE code = 'ID-PHOTO') AS n_id_photo,
       COUNT(*) FILTER (WHERE code = 'INC') AS n_inc,
       COUNT(*) FILTER (WHERE code = 'INC-SE-Y1') AS n_inc_se_y1,
       COUNT(*) FILTER (WHERE code = 'INC-SE-Y2') AS n_inc_se_y2,
       COUNT(*) FILTER (WHERE code = 'INC-TR') AS n_inc_tr,
       COUNT(*) FILTER (WHERE code = 'LIC') AS n_lic,
       COUNT(*) FILTER (WHERE code = 'MIL') AS n_mil,
       COUNT(*) FILTER (WHERE code = 'OWN') AS n_own,
       COUNT(*) FILTER (WHERE code = 'PHONE') AS n_phone,
       COUNT(*) FILTER (WHERE code = 'RES') AS n_res,
       COUNT(*) FILTER (WHERE code = 'SANC') AS n_sanc,
       COUNT(*) FILTER (WHERE code = 'SSN') AS n_ssn,
       COUNT(*) FILTER (WHERE code = 'TAX') AS n_tax,
       COUNT(*) FILTER (WHERE code = 'TAX-TR') AS n_tax_tr,
       COUNT(*) FILTER (WHERE code = 'UTIL') AS n_util,
       COALESCE(AVG(CAST(CAST(is_originated AS INTEGER) AS DOUBLE)), 0) AS label
FROM dialer_training
GROUP BY listing_id
