-- First daily HR and RR of stays observed through their final day, within four sample deviations.
WITH names AS (
  SELECT item_id, arg_max(name, line_no) AS feature FROM item_dictionary
  WHERE links_to = 'chartevents' GROUP BY item_id),
e AS (SELECT DISTINCT * FROM chart_events),
clean AS (
  SELECT e.row_id, e.stay_id, n.feature, e.chart_time, CAST(e.chart_time AS DATE) AS chart_date,
         regexp_replace(e.value, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tv
  FROM e JOIN names n ON e.item_id = n.item_id
  WHERE e.value IS NOT NULL AND n.feature IN ('HR', 'RR')),
num AS (
  SELECT *, TRY_CAST(tv AS DOUBLE) AS v FROM clean
  WHERE regexp_full_match(tv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
pv AS (
  SELECT stay_id, chart_date,
         first(v ORDER BY chart_time, row_id) FILTER (WHERE feature = 'HR') AS HR,
         first(v ORDER BY chart_time, row_id) FILTER (WHERE feature = 'RR') AS RR
  FROM num WHERE v IS NOT NULL GROUP BY stay_id, chart_date),
j AS (
  SELECT pv.stay_id, pv.chart_date, CAST(pv.chart_date - CAST(a.admit_time AS DATE) AS INTEGER) AS Day,
         pv.HR, pv.RR,
         CAST(floor((epoch_us(a.disch_time) - epoch_us(a.admit_time)) / 86400e6) AS INTEGER) AS DAYS_TO_DISCH
  FROM pv JOIN admissions a ON pv.stay_id = a.stay_id
  WHERE pv.HR IS NOT NULL AND pv.RR IS NOT NULL),
f AS (SELECT * FROM j WHERE stay_id IN (
        SELECT stay_id FROM j GROUP BY stay_id HAVING max(Day) = max(DAYS_TO_DISCH))),
st AS (SELECT avg(HR) AS mh, stddev_samp(HR) AS sh, avg(RR) AS mr, stddev_samp(RR) AS sr FROM f)
SELECT f.* FROM f, st
WHERE (st.sh IS NULL OR st.sh = 0 OR abs(f.HR - st.mh) / st.sh < 4)
  AND (st.sr IS NULL OR st.sr = 0 OR abs(f.RR - st.mr) / st.sr < 4)
