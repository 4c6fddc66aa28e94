-- Each delivered trip once.
SELECT DISTINCT trip_id, user_id, subscriber_type, duration_sec, start_station_id, end_station_id,
       zip_code, start_timestamp, start_date
FROM trips
