-- Per delivery day: trips, late trips, largest delay and trips without a valid time.
WITH t AS (SELECT DISTINCT trip_id, start_date, CAST(CASE WHEN regexp_full_match(start_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_timestamp, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS ride_date FROM trips)
SELECT start_date, count(*) AS trips,
       count(*) FILTER (WHERE ride_date < start_date) AS late_trips,
       CAST(max(date_diff('day', ride_date, start_date)) FILTER (WHERE ride_date < start_date) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE ride_date IS NULL) AS invalid_time
FROM t GROUP BY start_date
