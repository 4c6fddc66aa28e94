-- Each trip with its rider's overall first-seen time and age.
WITH t AS (SELECT DISTINCT trip_id, user_id, start_date, CASE WHEN regexp_full_match(start_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_timestamp, '%Y-%m-%dT%H:%M:%S') END AS trip_ts FROM trips),
fs AS (SELECT user_id, min(trip_ts) AS first_seen FROM t WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT t.trip_id, t.user_id, t.start_date, t.trip_ts, fs.first_seen,
       date_diff('second', fs.first_seen, t.trip_ts) // 86400 AS age_days,
       CAST(date_diff('day', CAST(fs.first_seen AS DATE), CAST(t.trip_ts AS DATE)) AS INTEGER) AS age_calendar_days
FROM t LEFT JOIN fs ON t.user_id = fs.user_id
