-- Users who rated both items of every ordered pair, diagonal included.
WITH clean AS (SELECT user_id, item_id, max(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id), co AS (SELECT a.item_id AS row_item, b.item_id AS col_item, count(*) AS cnt FROM clean a JOIN clean b ON a.user_id = b.user_id GROUP BY ALL), w AS (SELECT row_item, col_item, cnt / sum(cnt) OVER (PARTITION BY row_item) AS weight FROM co) SELECT row_item, col_item, cnt AS count FROM co
