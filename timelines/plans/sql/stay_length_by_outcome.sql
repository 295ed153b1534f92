-- Continues build_cohort (c6): every stay once, its length in days and in rows.
SELECT DEATH, count(*) AS n_stays, avg(days) AS mean_days, avg(steps) AS mean_steps
FROM (SELECT stay_id, DEATH, max(DAYS_TO_DISCH) AS days, count(*) AS steps FROM c6 GROUP BY stay_id, DEATH)
GROUP BY DEATH
