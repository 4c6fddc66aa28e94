-- Bikes leaving and reaching each station per hour, with the running surplus.
WITH s AS (SELECT DISTINCT ON (trip_id) * FROM trips), e AS (SELECT DISTINCT ON (trip_id) * FROM trip_ends),
m AS (
    SELECT start_station_id AS station_id, CASE WHEN regexp_full_match(start_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_timestamp, '%Y-%m-%dT%H:%M:%S') END AS ts, 1 AS departure, 0 AS arrival FROM s
    UNION ALL
    SELECT end_station_id, CASE WHEN regexp_full_match(end_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_timestamp, '%Y-%m-%dT%H:%M:%S') END, 0, 1 FROM s JOIN e USING (trip_id)
),
h AS (SELECT station_id, date_trunc('hour', ts) AS hour, sum(departure)::BIGINT AS departures, sum(arrival)::BIGINT AS arrivals FROM m WHERE station_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT station_id, hour, departures, arrivals, CAST(sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY hour) AS BIGINT) AS balance FROM h
