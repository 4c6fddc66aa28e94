-- Current station name: the row with the latest installed date, trimmed.
SELECT station_id, regexp_replace(arg_max(name, installed), '^\s+|\s+$', '', 'g') AS name, max(installed) AS installed
FROM stations GROUP BY station_id
