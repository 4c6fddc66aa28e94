-- Accepted and refused applications per state and month.
WITH a AS (
    SELECT addr_state AS state, CASE WHEN regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}') THEN try_strptime(issue_d, '%b-%Y')::DATE END AS month,
        1 AS accepted, 0 AS rejected, loan_amnt AS a, NULL AS r FROM loans
    UNION ALL
    SELECT state, date_trunc('month', CASE WHEN regexp_full_match(application_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(application_date AS DATE) END)::DATE, 0, 1, NULL, amount_requested FROM loan_rejects
),
n AS (
    SELECT state, month, accepted, rejected, CASE WHEN regexp_full_match(trim(a, E' \t\n\r'), '[+-]?[0-9]+(\.[0-9]+)?') THEN trim(a, E' \t\n\r')::DOUBLE END AS a,
        CASE WHEN regexp_full_match(trim(r, E' \t\n\r'), '[+-]?[0-9]+(\.[0-9]+)?') THEN trim(r, E' \t\n\r')::DOUBLE END AS r FROM a
)
SELECT state, month, sum(accepted)::BIGINT AS accepted, sum(rejected)::BIGINT AS rejected, sum(accepted) / count(*) AS acceptance_rate, avg(a) AS avg_accepted_amnt, avg(r) AS avg_rejected_amnt
FROM n GROUP BY state, month
