-- One trimmed title per item, the greatest when listed twice.
WITH tc AS (SELECT item_id, max(NULLIF(regexp_replace(title, '^\s+|\s+$', '', 'g'), '')) AS title FROM titles GROUP BY item_id) SELECT * FROM tc
