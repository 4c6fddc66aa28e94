-- For every item, its 10 most similar items with strength above 1.
WITH clean AS (SELECT user_id, item_id, max(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id), tc AS (SELECT item_id, max(NULLIF(regexp_replace(title, '^\s+|\s+$', '', 'g'), '')) AS title FROM titles GROUP BY item_id), pairs AS (SELECT a.user_id, a.item_id AS item1, b.item_id AS item2, a.rating AS x, b.rating AS y FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.item_id < b.item_id), sims AS (SELECT item1, item2, coalesce(sum(x*y) / NULLIF(sqrt(sum(x*x)) * sqrt(sum(y*y)), 0), 0.0) AS score, count(*) AS strength FROM pairs GROUP BY item1, item2),
both_ways AS (
    SELECT item1 AS item_id, item2 AS similar_item_id, score, strength FROM sims
    UNION ALL SELECT item2, item1, score, strength FROM sims
)
SELECT both_ways.item_id, CAST(row_number() OVER (PARTITION BY both_ways.item_id ORDER BY round(score, 10) DESC, strength DESC, similar_item_id) AS INTEGER) AS rank,
       similar_item_id, tc.title, score, strength
FROM both_ways LEFT JOIN tc ON tc.item_id = both_ways.similar_item_id
WHERE strength > 1
QUALIFY rank <= 10
