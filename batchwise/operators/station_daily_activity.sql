-- Trips, riders and mean duration per start station and day, with the station name.
WITH t AS (SELECT DISTINCT trip_id, user_id, start_station_id, duration_sec, start_date FROM trips WHERE start_station_id IS NOT NULL),
a AS (SELECT start_date, start_station_id, count(*) AS trips, count(DISTINCT user_id) AS riders,
             avg(duration_sec) AS avg_duration_sec FROM t GROUP BY ALL),
n AS (SELECT station_id, regexp_replace(arg_max(name, installed), '^\s+|\s+$', '', 'g') AS name FROM stations GROUP BY station_id)
SELECT a.start_date, a.start_station_id, n.name, a.trips, a.riders, a.avg_duration_sec
FROM a LEFT JOIN n ON a.start_station_id = n.station_id
