-- The ten best continuations of phrases starting with 'th'.
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, text FROM corpus WHERE text IS NOT NULL), recs AS (SELECT doc_id, list_filter(string_split(text, '.'), lambda x: regexp_replace(x, '\s', '', 'g') <> '') AS l FROM docs), sent AS (SELECT doc_id, CAST(i - 1 AS INTEGER) AS sentence_no, l[i] AS sentence FROM recs, generate_series(1, len(l)) AS t(i)), tok AS (SELECT doc_id, sentence_no, regexp_extract_all(lower(sentence), '[a-z]+') AS words FROM sent), ng AS (SELECT array_to_string(words[i:i+n-1], ' ') AS ngram FROM tok, generate_series(1, len(words)) AS a(i), generate_series(2, 5) AS b(n) WHERE i + n - 1 <= len(words)), counts AS (SELECT ngram, count(*) AS count FROM ng GROUP BY ngram), ph AS (SELECT regexp_extract(ngram, '^(.*) [^ ]+$', 1) AS starting_phrase, regexp_extract(ngram, '[^ ]+$') AS following_word, count FROM counts), model AS (SELECT starting_phrase, following_word, count FROM ph WHERE count >= 20 QUALIFY rank() OVER (PARTITION BY starting_phrase ORDER BY count DESC) <= 5)
SELECT CAST(row_number() OVER (ORDER BY count DESC, starting_phrase, following_word) AS INTEGER) AS rank, starting_phrase, following_word, count
FROM model WHERE starts_with(starting_phrase, 'th') QUALIFY rank <= 10
