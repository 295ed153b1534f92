-- Log rows per data-quality problem.
WITH listed AS (SELECT DISTINCT item_id FROM item_dictionary WHERE links_to = 'chartevents'),
e AS (SELECT DISTINCT * FROM chart_events),
j AS (
  SELECT e.*, e.item_id IN (SELECT item_id FROM listed) AS is_listed,
         regexp_full_match(regexp_replace(e.value, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
                           '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok,
         a.stay_id IS NOT NULL AS known, a.admit_time, a.disch_time
  FROM e LEFT JOIN admissions a ON e.stay_id = a.stay_id)
SELECT 'repeated_copy' AS problem, (SELECT count(*) FROM chart_events) - (SELECT count(*) FROM e) AS n_rows
UNION ALL SELECT 'unlisted_item', count(*) FILTER (WHERE NOT is_listed) FROM j
UNION ALL SELECT 'unparseable_value', count(*) FILTER (WHERE is_listed AND NOT coalesce(ok, false)) FROM j
UNION ALL SELECT 'unknown_stay', count(*) FILTER (WHERE NOT known) FROM j
UNION ALL SELECT 'outside_stay', count(*) FILTER (WHERE known AND (chart_time < admit_time OR chart_time > disch_time)) FROM j
UNION ALL SELECT 'late_record', count(*) FILTER (WHERE epoch_us(store_time) - epoch_us(chart_time) > 86400000000) FROM j
