-- Per first-seen date and first station: cohort size and riders returning at age 1, 3 and 7.
WITH params AS (SELECT max(start_date) AS as_of FROM trips),
v AS (
    SELECT user_id, start_station_id, CASE WHEN regexp_full_match(start_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_timestamp, '%Y-%m-%dT%H:%M:%S') END AS ts FROM trips
    WHERE start_date <= (SELECT as_of FROM params) AND user_id IS NOT NULL
),
f AS (SELECT user_id, min(ts) AS first_seen FROM v GROUP BY user_id HAVING min(ts) IS NOT NULL),
fs AS (SELECT f.user_id, first_seen, min(start_station_id) AS start_station_id FROM f JOIN v ON v.user_id = f.user_id AND v.ts = f.first_seen GROUP BY ALL),
ages AS (
    SELECT DISTINCT v.user_id, date_diff('second', fs.first_seen, v.ts) // 86400 AS age
    FROM v JOIN fs USING (user_id) WHERE v.ts IS NOT NULL
),
c AS (
    SELECT CAST(fs.first_seen AS DATE) AS cohort_date, start_station_id, count(*) AS cohort_size,
        count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ages a WHERE a.user_id = fs.user_id AND a.age = 1)) AS r1,
        count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ages a WHERE a.user_id = fs.user_id AND a.age = 3)) AS r3,
        count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ages a WHERE a.user_id = fs.user_id AND a.age = 7)) AS r7
    FROM fs GROUP BY 1, 2
)
SELECT cohort_date, start_station_id, cohort_size,
    CASE WHEN cohort_date + 2 <= (SELECT as_of FROM params) THEN r1 END AS retained_1,
    CASE WHEN cohort_date + 4 <= (SELECT as_of FROM params) THEN r3 END AS retained_3,
    CASE WHEN cohort_date + 8 <= (SELECT as_of FROM params) THEN r7 END AS retained_7,
    CASE WHEN cohort_date + 2 <= (SELECT as_of FROM params) THEN r1 / cohort_size END AS rate_1,
    CASE WHEN cohort_date + 4 <= (SELECT as_of FROM params) THEN r3 / cohort_size END AS rate_3,
    CASE WHEN cohort_date + 8 <= (SELECT as_of FROM params) THEN r7 / cohort_size END AS rate_7
FROM c
