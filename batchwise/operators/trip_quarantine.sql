-- Trips set aside, one row per problem.
SELECT DISTINCT trip_id, 'missing_user' AS reason, start_date FROM trips WHERE user_id IS NULL
UNION
SELECT DISTINCT trip_id, 'bad_timestamp' AS reason, start_date FROM trips WHERE (CASE WHEN regexp_full_match(start_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_timestamp, '%Y-%m-%dT%H:%M:%S') END) IS NULL
