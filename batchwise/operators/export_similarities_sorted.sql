-- Every pair similarity, as written to sorted text and read back.
WITH clean AS (SELECT user_id, item_id, max(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id), pairs AS (SELECT a.user_id, a.item_id AS item1, b.item_id AS item2, a.rating AS x, b.rating AS y FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.item_id < b.item_id), sims AS (SELECT item1, item2, coalesce(sum(x*y) / NULLIF(sqrt(sum(x*x)) * sqrt(sum(y*y)), 0), 0.0) AS score, count(*) AS strength FROM pairs GROUP BY item1, item2) SELECT * FROM sims
