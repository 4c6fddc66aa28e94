-- Each user's rated items and ratings, sorted by item.
WITH clean AS (SELECT user_id, item_id, max(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id)
SELECT user_id, list({'item_id': item_id, 'rating': rating} ORDER BY item_id) AS basket, CAST(count(*) AS INTEGER) AS n_items
FROM clean GROUP BY user_id
