-- Numeric text fields that are not plain numbers, with row counts.
SELECT 'loans' AS source_table, 'loan_amnt' AS column_name, loan_amnt AS bad_value, count(*) AS rows FROM loans WHERE loan_amnt IS NOT NULL AND NOT regexp_full_match(regexp_replace(loan_amnt, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY loan_amnt
UNION ALL
SELECT 'loans' AS source_table, 'int_rate' AS column_name, int_rate AS bad_value, count(*) AS rows FROM loans WHERE int_rate IS NOT NULL AND NOT regexp_full_match(regexp_replace(int_rate, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY int_rate
UNION ALL
SELECT 'loans' AS source_table, 'installment' AS column_name, installment AS bad_value, count(*) AS rows FROM loans WHERE installment IS NOT NULL AND NOT regexp_full_match(regexp_replace(installment, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY installment
UNION ALL
SELECT 'loans' AS source_table, 'annual_inc' AS column_name, annual_inc AS bad_value, count(*) AS rows FROM loans WHERE annual_inc IS NOT NULL AND NOT regexp_full_match(regexp_replace(annual_inc, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY annual_inc
UNION ALL
SELECT 'loans' AS source_table, 'tot_coll_amt' AS column_name, tot_coll_amt AS bad_value, count(*) AS rows FROM loans WHERE tot_coll_amt IS NOT NULL AND NOT regexp_full_match(regexp_replace(tot_coll_amt, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY tot_coll_amt
UNION ALL
SELECT 'loan_rejects' AS source_table, 'amount_requested' AS column_name, amount_requested AS bad_value, count(*) AS rows FROM loan_rejects WHERE amount_requested IS NOT NULL AND NOT regexp_full_match(regexp_replace(amount_requested, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY amount_requested
UNION ALL
SELECT 'loan_rejects' AS source_table, 'risk_score' AS column_name, risk_score AS bad_value, count(*) AS rows FROM loan_rejects WHERE risk_score IS NOT NULL AND NOT regexp_full_match(regexp_replace(risk_score, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY risk_score
UNION ALL
SELECT 'loan_rejects' AS source_table, 'debt_to_income_ratio' AS column_name, debt_to_income_ratio AS bad_value, count(*) AS rows FROM loan_rejects WHERE debt_to_income_ratio IS NOT NULL AND NOT regexp_full_match(regexp_replace(debt_to_income_ratio, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY debt_to_income_ratio
