-- Summary of the day before the latest day, flagged for returns at age 1 on the latest day.
WITH params AS (SELECT max(start_date) AS d FROM trips),
s AS (
    SELECT start_date, user_id, subscriber_type, start_station_id, end_station_id, zip_code,
           avg(duration_sec) AS avg_duration_sec
    FROM (SELECT DISTINCT * FROM trips WHERE start_date = (SELECT d FROM params) - 1)
    GROUP BY ALL
),
v AS (SELECT user_id, start_date, CASE WHEN regexp_full_match(start_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_timestamp, '%Y-%m-%dT%H:%M:%S') END AS ts FROM trips WHERE start_date <= (SELECT d FROM params) AND user_id IS NOT NULL),
fs AS (SELECT user_id, min(ts) AS f FROM v GROUP BY user_id),
r AS (
    SELECT DISTINCT v.user_id FROM v JOIN fs USING (user_id)
    WHERE v.start_date = (SELECT d FROM params) AND v.ts IS NOT NULL AND date_diff('second', fs.f, v.ts) // 86400 = 1
)
SELECT s.*, 1 AS horizon, CASE WHEN s.user_id IN (SELECT user_id FROM r) THEN 1 ELSE 0 END AS retention
FROM s
