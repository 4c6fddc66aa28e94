-- Borrower-profile aggregate over accepted (not fully paid) and rejected loans.
WITH r AS (
    SELECT term, home_ownership, addr_state, title, emp_length,
           CASE WHEN regexp_full_match(regexp_replace(loan_amnt, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(loan_amnt, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amt, CASE WHEN regexp_full_match(regexp_replace(int_rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(int_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate, CASE WHEN regexp_full_match(regexp_replace(annual_inc, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(annual_inc, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS inc,
           (CASE WHEN regexp_full_match(regexp_replace(installment, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(installment, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / NULLIF((CASE WHEN regexp_full_match(regexp_replace(annual_inc, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(annual_inc, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / 12.0, 0) AS dti,
           CASE WHEN tot_coll_amt IS NOT NULL AND tot_coll_amt <> '0' THEN 1 ELSE 0 END AS coll,
           CASE WHEN regexp_full_match(regexp_replace(installment, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(installment, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS inst
    FROM loans WHERE loan_status IS NOT NULL AND loan_status <> 'Fully Paid'
    UNION ALL
    SELECT NULL, NULL, state, loan_title, employment_length, CASE WHEN regexp_full_match(regexp_replace(amount_requested, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(amount_requested, '^\s+|\s+$', '', 'g') AS DOUBLE) END, NULL, NULL,
           CASE WHEN regexp_full_match(regexp_replace(debt_to_income_ratio, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(debt_to_income_ratio, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0, NULL
    FROM loan_rejects
)
SELECT term, home_ownership, addr_state, title, emp_length,
       avg(amt) AS avg_loan_amnt, avg(rate) AS avg_int_rate, avg(inc) AS avg_annual_inc, avg(dti) AS avg_DTI,
       CAST(sum(coll) AS BIGINT) AS sum_has_collection, avg(inst) AS avg_installment
FROM r GROUP BY ALL
