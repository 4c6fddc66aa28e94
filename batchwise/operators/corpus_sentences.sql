-- Records of each document: pieces between full stops, blanks dropped.
WITH docs AS (SELECT DISTINCT ON (doc_id) doc_id, text FROM corpus WHERE text IS NOT NULL), recs AS (SELECT doc_id, list_filter(string_split(text, '.'), lambda x: regexp_replace(x, '\s', '', 'g') <> '') AS l FROM docs), sent AS (SELECT doc_id, CAST(i - 1 AS INTEGER) AS sentence_no, l[i] AS sentence FROM recs, generate_series(1, len(l)) AS t(i)) SELECT * FROM sent
