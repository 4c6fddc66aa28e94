WITH fields AS (
    SELECT string_split(line, CASE WHEN contains(line, chr(9)) THEN chr(9) ELSE ',' END) AS f
    FROM source_lines
    WHERE feed = 'ratings'
), texts AS (
    SELECT regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS u,
           regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS i,
           regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS r
    FROM fields
)
SELECT TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(i AS BIGINT) AS item_id, TRY_CAST(r AS DOUBLE) AS rating
FROM texts
WHERE regexp_full_match(u, '[+-]?[0-9]+') AND regexp_full_match(i, '[+-]?[0-9]+')
  AND regexp_full_match(r, '[+-]?[0-9]+(\.[0-9]+)?')
  AND TRY_CAST(u AS BIGINT) IS NOT NULL AND TRY_CAST(i AS BIGINT) IS NOT NULL
