-- Every pair of items rated by the same user.
WITH clean AS (SELECT user_id, item_id, max(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id), pairs AS (SELECT a.user_id, a.item_id AS item1, b.item_id AS item2, a.rating AS x, b.rating AS y FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.item_id < b.item_id)
SELECT user_id, item1, item2, x AS rating1, y AS rating2 FROM pairs
