WITH fields AS (
    SELECT string_split(line, CASE WHEN contains(line, '::') THEN '::' ELSE '|' END) AS f
    FROM source_lines
    WHERE feed = 'titles'
), texts AS (
    SELECT regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS i, regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS t
    FROM fields
)
SELECT TRY_CAST(i AS BIGINT) AS item_id, max(t) AS title
FROM texts
WHERE regexp_full_match(i, '[+-]?[0-9]+') AND TRY_CAST(i AS BIGINT) IS NOT NULL AND t != ''
GROUP BY 1
