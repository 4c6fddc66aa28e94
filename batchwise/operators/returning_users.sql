-- Days on which a rider rides at age exactly 1, 3 or 7 (running first seen).
WITH v AS (SELECT DISTINCT user_id, start_date, CASE WHEN regexp_full_match(start_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_timestamp, '%Y-%m-%dT%H:%M:%S') END AS ts FROM trips WHERE user_id IS NOT NULL),
day_min AS (SELECT user_id, start_date, min(ts) AS m FROM v WHERE ts IS NOT NULL GROUP BY ALL),
f AS (SELECT user_id, start_date,
        min(m) OVER (PARTITION BY user_id ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
      FROM day_min)
SELECT DISTINCT v.start_date, v.user_id, CAST(date_diff('second', f.f, v.ts) // 86400 AS INTEGER) AS horizon
FROM v JOIN f ON v.user_id = f.user_id AND v.start_date = f.start_date
WHERE v.ts IS NOT NULL AND date_diff('second', f.f, v.ts) // 86400 IN (1, 3, 7)
