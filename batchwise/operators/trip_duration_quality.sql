-- Recorded durations against the rides' own times, per delivery day.
WITH s AS (SELECT DISTINCT ON (trip_id) * FROM trips), e AS (SELECT DISTINCT ON (trip_id) * FROM trip_ends),
t AS (
    SELECT start_date, CASE WHEN isfinite(duration_sec) THEN duration_sec END AS duration,
        date_diff('second', CASE WHEN regexp_full_match(start_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_timestamp, '%Y-%m-%dT%H:%M:%S') END,
            CASE WHEN regexp_full_match(end_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_timestamp, '%Y-%m-%dT%H:%M:%S') END) AS took
    FROM s LEFT JOIN e USING (trip_id)
)
SELECT start_date, count(*) AS trips, count(*) FILTER (WHERE duration - took IS NULL) AS unchecked,
    count(*) FILTER (WHERE duration IS NOT NULL AND took < 0) AS backwards,
    count(*) FILTER (WHERE abs(duration - took) > 60) AS mismatched, max(abs(duration - took)) AS max_error_sec
FROM t GROUP BY start_date
