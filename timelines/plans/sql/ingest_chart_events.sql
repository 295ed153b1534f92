-- Valid log rows: listed chart item and a value that is a trimmed plain decimal; copies once.
WITH names AS (
  SELECT DISTINCT item_id FROM item_dictionary WHERE links_to = 'chartevents'),
e AS (SELECT DISTINCT * FROM chart_events),
t AS (
  SELECT e.*, regexp_replace(e.value, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tv
  FROM e WHERE e.item_id IN (SELECT item_id FROM names))
SELECT row_id, stay_id, item_id, chart_time, store_time, value,
       TRY_CAST(tv AS DOUBLE) AS value_num, CAST(chart_time AS DATE) AS chart_date
FROM t
WHERE regexp_full_match(tv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
