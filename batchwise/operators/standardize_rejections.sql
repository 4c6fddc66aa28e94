-- Rejected applications in the common loan record shape.
SELECT amount_requested AS loan_amnt, CAST(NULL AS VARCHAR) AS term, CAST(NULL AS VARCHAR) AS int_rate,
       CAST(NULL AS VARCHAR) AS installment, CAST(NULL AS VARCHAR) AS home_ownership, CAST(NULL AS VARCHAR) AS annual_inc,
       CASE WHEN regexp_full_match(regexp_replace(debt_to_income_ratio, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(debt_to_income_ratio, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS DTI, debt_to_income_ratio AS dti_text,
       state AS addr_state, employment_length AS emp_length, loan_title AS title, 0 AS has_collection
FROM loan_rejects
