-- The stored table of the daily schedule run through the latest day equals
-- the one-job cohort retention table.
WITH params AS (SELECT max(start_date) AS as_of FROM trips),
t AS (
    SELECT DISTINCT * FROM trips WHERE start_date <= (SELECT as_of FROM params)
),
v AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(start_timestamp, '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM t
),
day_min AS (
    SELECT user_id, start_date, min(ts) AS m
    FROM v WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, start_date
),
first_upto AS (
    SELECT user_id, start_date,
           min(m) OVER (PARTITION BY user_id ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM day_min
),
returns AS (
    SELECT DISTINCT v.user_id, v.start_date, (date_diff('second', f.f, v.ts) // 86400) AS age
    FROM v JOIN first_upto f ON v.user_id = f.user_id AND v.start_date = f.start_date
    WHERE v.ts IS NOT NULL
),
s AS (
    SELECT start_date, user_id, subscriber_type, start_station_id, end_station_id, zip_code,
           avg(duration_sec) AS avg_duration_sec
    FROM t
    GROUP BY start_date, user_id, subscriber_type, start_station_id, end_station_id, zip_code
)
SELECT s.*,
    CAST(CASE WHEN s.start_date + 1 > (SELECT as_of FROM params) THEN NULL
         WHEN EXISTS (SELECT 1 FROM returns r WHERE r.user_id = s.user_id AND r.age = 1
                      AND r.start_date = s.start_date + 1) THEN 1 ELSE 0 END AS INTEGER) AS retention_1,
    CAST(CASE WHEN s.start_date + 3 > (SELECT as_of FROM params) THEN NULL
         WHEN EXISTS (SELECT 1 FROM returns r WHERE r.user_id = s.user_id AND r.age = 3
                      AND r.start_date = s.start_date + 3) THEN 1 ELSE 0 END AS INTEGER) AS retention_3,
    CAST(CASE WHEN s.start_date + 7 > (SELECT as_of FROM params) THEN NULL
         WHEN EXISTS (SELECT 1 FROM returns r WHERE r.user_id = s.user_id AND r.age = 7
                      AND r.start_date = s.start_date + 7) THEN 1 ELSE 0 END AS INTEGER) AS retention_7
FROM s
