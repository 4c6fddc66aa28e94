-- Accepted loans not fully paid and all rejected applications in one shape.
SELECT 'accepted' AS source, id, loan_amnt, term, int_rate, installment, home_ownership, annual_inc,
       (CASE WHEN regexp_full_match(regexp_replace(installment, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(installment, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / NULLIF((CASE WHEN regexp_full_match(regexp_replace(annual_inc, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(annual_inc, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / 12.0, 0) AS DTI, addr_state, emp_length, title,
       CASE WHEN tot_coll_amt IS NOT NULL AND tot_coll_amt <> '0' THEN 1 ELSE 0 END AS has_collection
FROM loans WHERE loan_status IS NOT NULL AND loan_status <> 'Fully Paid'
UNION ALL
SELECT 'rejected', NULL, amount_requested, NULL, NULL, NULL, NULL, NULL,
       CASE WHEN regexp_full_match(regexp_replace(debt_to_income_ratio, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(debt_to_income_ratio, '^\s+|\s+$', '', 'g') AS DOUBLE) END, state, employment_length, loan_title, 0
FROM loan_rejects
