-- Per item: distinct stay-days with at least one chart row.
WITH d AS (SELECT DISTINCT stay_id, CAST(chart_time AS DATE) AS day, item_id FROM chart_events)
SELECT d.item_id, k.label, count(*) AS n_days
FROM d LEFT JOIN item_catalog k ON d.item_id = k.item_id GROUP BY d.item_id, k.label
