-- The registry a stream of all trips leaves: earliest valid time per rider.
SELECT user_id, min(CASE WHEN regexp_full_match(start_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_timestamp, '%Y-%m-%dT%H:%M:%S') END) AS first_seen
FROM trips WHERE user_id IS NOT NULL GROUP BY user_id
