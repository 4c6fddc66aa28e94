-- The 10 items most similar to the most-rated item (score > 0.97, strength > 50).
WITH clean AS (SELECT user_id, item_id, max(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id), tc AS (SELECT item_id, max(NULLIF(regexp_replace(title, '^\s+|\s+$', '', 'g'), '')) AS title FROM titles GROUP BY item_id),
target AS (SELECT item_id FROM clean GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1),
p AS (
    SELECT b.item_id, sum(a.rating*a.rating) AS xx, sum(b.rating*b.rating) AS yy, sum(a.rating*b.rating) AS xy, count(*) AS strength
    FROM clean a JOIN clean b ON a.user_id = b.user_id
    WHERE a.item_id = (SELECT item_id FROM target) AND b.item_id <> a.item_id
    GROUP BY b.item_id
),
s AS (SELECT item_id, coalesce(xy / NULLIF(sqrt(xx) * sqrt(yy), 0), 0.0) AS score, strength FROM p)
SELECT CAST(row_number() OVER (ORDER BY round(score, 10) DESC, strength DESC, item_id) AS INTEGER) AS rank, s.item_id, tc.title, score, strength
FROM s LEFT JOIN tc USING (item_id)
WHERE score > 0.97 AND strength > 50
QUALIFY rank <= 10
