-- Continues build_cohort after its complete rows (c4): stay-days before a stay's end, with what happens a day later.
starts AS (
  SELECT stay_id, min(start_time) FILTER (WHERE kind = 'intubation') AS intubated,
         min(start_time) FILTER (WHERE kind = 'ecmo') AS ecmo
  FROM pe GROUP BY stay_id)
SELECT c4.*,
  CAST(coalesce(CAST(a.death_time AS DATE) = chart_date + 1, false) AS INTEGER) AS died_next_day,
  CAST(a.death_time IS NULL AND coalesce(CAST(a.disch_time AS DATE) = chart_date + 1, false) AS INTEGER) AS discharged_next_day,
  CAST(coalesce(CAST(s.intubated AS DATE) = chart_date + 1, false) AS INTEGER) AS intubation_next_day,
  CAST(coalesce(CAST(s.ecmo AS DATE) = chart_date + 1, false) AS INTEGER) AS ecmo_next_day
FROM c4 JOIN admissions a ON a.stay_id = c4.stay_id LEFT JOIN starts s ON s.stay_id = c4.stay_id
WHERE chart_date < CAST(coalesce(a.death_time, a.disch_time) AS DATE)
