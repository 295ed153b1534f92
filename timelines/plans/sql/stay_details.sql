-- Per stay: floored 24-hour durations, outcome flag, capped calendar-year age, gender text.
SELECT a.stay_id, a.person_id, a.admit_time,
       CAST(floor((epoch_us(a.disch_time) - epoch_us(a.admit_time)) / 86400e6) AS INTEGER) AS DAYS_TO_DISCH,
       CAST(floor((epoch_us(a.death_time) - epoch_us(a.admit_time)) / 86400e6) AS INTEGER) AS DAYS_TO_DEATH,
       CAST(a.death_time IS NOT NULL AS INTEGER) AS DEATH,
       CAST(CASE WHEN year(a.admit_time) - year(p.birth_time) > 89 THEN 89
                 ELSE year(a.admit_time) - year(p.birth_time) END AS INTEGER) AS AGE,
       p.gender AS GENDER
FROM admissions a JOIN patients p ON a.person_id = p.person_id
