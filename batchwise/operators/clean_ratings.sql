-- One rating per user and item: the highest non-null one.
WITH clean AS (SELECT user_id, item_id, max(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id) SELECT * FROM clean
