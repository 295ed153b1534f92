-- The registry cohort under the cohort's names.
WITH p AS (
  SELECT * FROM registry_patients
  WHERE final_outcome_unknown IS DISTINCT FROM 1
    AND pin IS NOT NULL AND weight IS NOT NULL AND comorbidity_obesity IS NOT NULL
    AND comorbidity_asthma IS NOT NULL AND comorbidity_chronic_cardiac_disease IS NOT NULL
    AND comorbidity_chronic_kidney_disease IS NOT NULL AND age_five_year_intervals IS NOT NULL
    AND final_outcome_death IS NOT NULL AND sex IS NOT NULL AND date_discharge IS NOT NULL
    AND date_outcome IS NOT NULL),
d AS (
  SELECT * FROM registry_daily
  WHERE pin IN (SELECT pin FROM p)
    AND serum_creatinine IS NOT NULL AND haemoglobin IS NOT NULL AND platelet_count IS NOT NULL
    AND glucose IS NOT NULL AND sao2 IS NOT NULL AND systolic_pressure IS NOT NULL
    AND diastolic_pressure IS NOT NULL AND blood_urea_nitrogen IS NOT NULL AND ph IS NOT NULL
    AND day > 0),
c AS (
  SELECT d.pin AS HADM_ID, d.date_daily, d.day AS Day, d.serum_creatinine AS Creatinine,
         d.haemoglobin AS Haemoglobin, d.platelet_count AS Platelet_count, d.glucose, d.sao2 AS SaO2,
         d.systolic_pressure, d.diastolic_pressure, d.blood_urea_nitrogen, d.ph AS pH,
         p.weight AS Weight_kg, p.age_five_year_intervals AS AGE,
         CAST(p.sex IS NOT DISTINCT FROM 'Male' AS INTEGER) AS GENDER, p.final_outcome_death AS DEATH,
         p.comorbidity_obesity AS Obesity, p.comorbidity_asthma AS Asthma,
         p.comorbidity_chronic_cardiac_disease AS Heart_disease,
         p.comorbidity_chronic_kidney_disease AS Chronic_Kidney_Disease, p.date_discharge, p.date_outcome
  FROM d JOIN p ON d.pin = p.pin),
f AS (SELECT * FROM c WHERE Day < 50),
u AS (SELECT DISTINCT * FROM f),
s AS (
  SELECT u.*,
         CAST(row_number() OVER (PARTITION BY HADM_ID ORDER BY date_daily, Day, Creatinine, Haemoglobin,
              Platelet_count, glucose, SaO2, systolic_pressure, diastolic_pressure, blood_urea_nitrogen,
              pH, Weight_kg, AGE, GENDER, Obesity, Asthma, Heart_disease, Chronic_Kidney_Disease) AS INTEGER) AS step,
         CAST(count(*) OVER (PARTITION BY HADM_ID) AS INTEGER) AS length
  FROM u),
sw AS (
  SELECT HADM_ID, step, length, CAST(SaO2 < 92 AS DOUBLE) AS risk_alone,
         sum(CAST(SaO2 < 92 AS DOUBLE)) OVER (PARTITION BY HADM_ID ORDER BY step) / step AS risk,
         CAST(first_value(DEATH) OVER (PARTITION BY HADM_ID ORDER BY step) AS INTEGER) AS label
  FROM s),
sc AS (SELECT *, CAST(risk > 0.5 AS INTEGER) AS cls FROM sw),
seq AS (SELECT HADM_ID, length, risk, cls, label FROM sc WHERE step = length)
SELECT * FROM c
