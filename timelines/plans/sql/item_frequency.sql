-- The 300 most charted items, copies once, with catalogue labels.
WITH e AS (SELECT DISTINCT * FROM chart_events),
c AS (SELECT item_id, count(*) AS n_rows FROM e GROUP BY item_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, item_id) AS INTEGER) AS rank, item_id, n_rows FROM c)
SELECT r.rank, r.item_id, k.label, r.n_rows FROM r LEFT JOIN item_catalog k ON r.item_id = k.item_id
WHERE r.rank <= 300
