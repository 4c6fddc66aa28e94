-- Mean trip duration per delivery day and rider group, every trip once.
SELECT start_date, user_id, subscriber_type, start_station_id, end_station_id, zip_code,
       avg(duration_sec) AS avg_duration_sec
FROM (SELECT DISTINCT * FROM trips)
GROUP BY start_date, user_id, subscriber_type, start_station_id, end_station_id, zip_code
