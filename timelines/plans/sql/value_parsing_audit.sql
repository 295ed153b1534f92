-- Each distinct raw text of a named chart item, its number, and the smoking recode.
WITH names AS (
  SELECT item_id, arg_max(name, line_no) AS feature FROM item_dictionary
  WHERE links_to = 'chartevents' GROUP BY item_id),
e AS (SELECT DISTINCT * FROM chart_events),
t AS (
  SELECT n.feature, e.value, regexp_replace(e.value, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tv
  FROM e JOIN names n ON e.item_id = n.item_id WHERE e.value IS NOT NULL)
SELECT feature, value,
       any_value(CASE WHEN regexp_full_match(tv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(tv AS DOUBLE) END) AS value_num,
       CAST(CASE WHEN feature = 'Smoking' THEN CASE WHEN value IN ('0', 'Never used') THEN 0 ELSE 1 END END AS INTEGER) AS smoking_recode,
       count(*) AS n_rows
FROM t GROUP BY feature, value
