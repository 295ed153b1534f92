-- Named, numeric, dated chart rows: copies once, NULL values dropped, unparseable text as NULL.
WITH names AS (
  SELECT item_id, arg_max(name, line_no) AS feature FROM item_dictionary
  WHERE links_to = 'chartevents' GROUP BY item_id),
e AS (SELECT DISTINCT * FROM chart_events),
t AS (
  SELECT e.*, n.feature,
         regexp_replace(e.value, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tv
  FROM e JOIN names n ON e.item_id = n.item_id
  WHERE e.value IS NOT NULL)
SELECT row_id, stay_id, feature, chart_time, CAST(chart_time AS DATE) AS chart_date,
       CASE WHEN regexp_full_match(tv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(tv AS DOUBLE) END AS value_num
FROM t
