-- New riders per first-seen date and the running total.
WITH fs AS (
    SELECT user_id, min(CASE WHEN regexp_full_match(start_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_timestamp, '%Y-%m-%dT%H:%M:%S') END) AS first_seen FROM trips WHERE user_id IS NOT NULL GROUP BY user_id
),
d AS (SELECT CAST(first_seen AS DATE) AS first_seen_date, count(*) AS new_users FROM fs WHERE first_seen IS NOT NULL GROUP BY 1)
SELECT first_seen_date, new_users,
       CAST(sum(new_users) OVER (ORDER BY first_seen_date) AS BIGINT) AS total_users
FROM d
