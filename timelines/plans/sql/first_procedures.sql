-- Per stay with a listed procedure: days from admission date to the first start, first value.
WITH kinds AS (
  SELECT item_id, arg_max(name, line_no) AS kind FROM item_dictionary
  WHERE links_to = 'procedureevents' GROUP BY item_id),
p AS (
  SELECT e.stay_id, k.kind, e.start_time, e.row_id, e.value
  FROM procedure_events e JOIN kinds k ON e.item_id = k.item_id
  WHERE k.kind IN ('intubation','invasive_ventilation','noninvasive_ventilation','ecmo')),
g AS (
  SELECT stay_id,
    min(start_time) FILTER (WHERE kind = 'intubation') AS s1,
    first(value ORDER BY start_time, row_id) FILTER (WHERE kind = 'intubation' AND value IS NOT NULL) AS v1,
    min(start_time) FILTER (WHERE kind = 'invasive_ventilation') AS s2,
    first(value ORDER BY start_time, row_id) FILTER (WHERE kind = 'invasive_ventilation' AND value IS NOT NULL) AS v2,
    min(start_time) FILTER (WHERE kind = 'noninvasive_ventilation') AS s3,
    first(value ORDER BY start_time, row_id) FILTER (WHERE kind = 'noninvasive_ventilation' AND value IS NOT NULL) AS v3,
    min(start_time) FILTER (WHERE kind = 'ecmo') AS s4,
    first(value ORDER BY start_time, row_id) FILTER (WHERE kind = 'ecmo' AND value IS NOT NULL) AS v4
  FROM p GROUP BY stay_id)
SELECT g.stay_id,
  CAST(CAST(g.s1 AS DATE) - CAST(a.admit_time AS DATE) AS INTEGER) AS intubation_DAYSTO, g.v1 AS intubation_VALUE,
  CAST(CAST(g.s2 AS DATE) - CAST(a.admit_time AS DATE) AS INTEGER) AS invasive_ventilation_DAYSTO, g.v2 AS invasive_ventilation_VALUE,
  CAST(CAST(g.s3 AS DATE) - CAST(a.admit_time AS DATE) AS INTEGER) AS noninvasive_ventilation_DAYSTO, g.v3 AS noninvasive_ventilation_VALUE,
  CAST(CAST(g.s4 AS DATE) - CAST(a.admit_time AS DATE) AS INTEGER) AS ecmo_DAYSTO, g.v4 AS ecmo_VALUE
FROM g LEFT JOIN admissions a ON g.stay_id = a.stay_id
