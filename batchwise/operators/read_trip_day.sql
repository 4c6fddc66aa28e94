-- Raw trips of the latest delivery day, repeats included.
SELECT user_id, subscriber_type, duration_sec, start_station_id, zip_code, end_station_id, start_timestamp, start_date
FROM trips WHERE start_date = (SELECT max(start_date) FROM trips)
