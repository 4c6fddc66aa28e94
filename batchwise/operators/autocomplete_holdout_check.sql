-- How often the model of older documents foresees the next word in those of the last 30 days.
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, text, fetched_at >= (SELECT max(fetched_at) - INTERVAL 30 DAY FROM corpus) AS newer FROM corpus),
recs AS (SELECT newer, unnest(string_split(text, '.')) AS sentence FROM docs WHERE text IS NOT NULL),
tok AS (SELECT newer, regexp_extract_all(lower(sentence), '[a-z]+') AS words FROM recs),
ng AS (SELECT newer, n - 1 AS phrase_words, array_to_string(words[i:i+n-2], ' ') AS phrase, words[i+n-1] AS word FROM tok, generate_series(1, len(words)) AS a(i), generate_series(2, 5) AS b(n) WHERE i + n - 1 <= len(words)),
model AS (SELECT phrase, word FROM ng WHERE NOT newer GROUP BY phrase, word HAVING count(*) >= 20 QUALIFY rank() OVER (PARTITION BY phrase ORDER BY count(*) DESC) <= 5),
c AS (SELECT phrase_words, phrase IN (SELECT phrase FROM model) AS answered, (phrase, word) IN (SELECT (phrase, word) FROM model) AS hit FROM ng WHERE newer)
SELECT l::INTEGER AS phrase_words, count(phrase_words) AS cases, count(*) FILTER (WHERE answered) AS answered, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE hit) / nullif(count(phrase_words), 0) AS hit_rate
FROM generate_series(1, 4) AS t(l) LEFT JOIN c ON phrase_words = l GROUP BY l
