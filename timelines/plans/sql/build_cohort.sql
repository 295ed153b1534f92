-- The model cohort: static values carried, clean complete rows, final-day rule, 4-sigma trim.
WITH names AS (
  SELECT item_id, arg_max(name, line_no) AS feature FROM item_dictionary
  WHERE links_to = 'chartevents' GROUP BY item_id),
e AS (SELECT DISTINCT * FROM chart_events),
clean AS (
  SELECT e.row_id, e.stay_id, n.feature, e.chart_time, CAST(e.chart_time AS DATE) AS chart_date,
         CASE WHEN regexp_full_match(regexp_replace(e.value, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(e.value, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS value_num
  FROM e JOIN names n ON e.item_id = n.item_id WHERE e.value IS NOT NULL),
pv AS (
  SELECT stay_id, chart_date,
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'ALT') AS "ALT",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'AST') AS "AST",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Bilirubin') AS "Bilirubin",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'CRP') AS "CRP",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'CVP') AS "CVP",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Creatinine') AS "Creatinine",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Diastolic_BP') AS "Diastolic_BP",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'FiO2') AS "FiO2",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'HCO3') AS "HCO3",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'HR') AS "HR",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Haemoglobin') AS "Haemoglobin",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Height_inches') AS "Height_inches",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Mean Arterial Pressure') AS "Mean_Arterial_Pressure",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'PCO2') AS "PCO2",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'PEEP_set') AS "PEEP_set",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'PaCO2') AS "PaCO2",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'PaO2') AS "PaO2",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Plateau_Pressure') AS "Plateau_Pressure",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Platelet_count') AS "Platelet_count",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Potassium') AS "Potassium",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'RR') AS "RR",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'SaO2') AS "SaO2",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Smoking') AS "Smoking",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Sodium') AS "Sodium",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Tidal') AS "Tidal",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Tidal_ml') AS "Tidal_ml",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Total_PEEP') AS "Total_PEEP",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Total_PEEP_cmH2O') AS "Total_PEEP_cmH2O",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'Weight_kg') AS "Weight_kg",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'arterial_bp_diastolic') AS "arterial_bp_diastolic",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'bp_systolic') AS "bp_systolic",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'pH') AS "pH",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'sofa') AS "sofa",
    first(value_num ORDER BY chart_time, row_id) FILTER (WHERE feature = 'temperature_c') AS "temperature_c"
  FROM clean WHERE value_num IS NOT NULL GROUP BY stay_id, chart_date),
sd AS (
  SELECT a.stay_id, a.admit_time,
         CAST(floor((epoch_us(a.disch_time) - epoch_us(a.admit_time)) / 86400e6) AS INTEGER) AS DAYS_TO_DISCH,
         CAST(floor((epoch_us(a.death_time) - epoch_us(a.admit_time)) / 86400e6) AS INTEGER) AS DAYS_TO_DEATH,
         CAST(a.death_time IS NOT NULL AS INTEGER) AS DEATH,
         CAST(CASE WHEN year(a.admit_time) - year(p.birth_time) > 89 THEN 89 ELSE year(a.admit_time) - year(p.birth_time) END AS INTEGER) AS AGE,
         p.gender AS GENDER
  FROM admissions a JOIN patients p ON a.person_id = p.person_id),
fl AS (
  SELECT a.stay_id,
    CAST(coalesce(max(d.icd9_code IN ('5851','5852','5853','5854','5855','5859')), false) AS INTEGER) AS Chronic_Kidney_Disease,
    CAST(coalesce(max(d.icd9_code IN ('27800','27801')), false) AS INTEGER) AS Obesity,
    CAST(coalesce(max(d.icd9_code IN ('7290')), false) AS INTEGER) AS Rheumatologic_Disorder,
    CAST(coalesce(max(d.icd9_code IN ('4292','4299')), false) AS INTEGER) AS Heart_disease,
    CAST(coalesce(max(d.icd9_code IN ('49300','49301','49302','49310','49311','49312','49320','49321','49322','49381','49382','49390','49391','49392')), false) AS INTEGER) AS Asthma
  FROM admissions a LEFT JOIN diagnoses d ON a.stay_id = d.stay_id GROUP BY a.stay_id),
kinds AS (
  SELECT item_id, arg_max(name, line_no) AS kind FROM item_dictionary
  WHERE links_to = 'procedureevents' GROUP BY item_id),
pe AS (
  SELECT e.stay_id, k.kind, e.start_time, e.row_id, e.value
  FROM procedure_events e JOIN kinds k ON e.item_id = k.item_id),
pg AS (
  SELECT stay_id,
    min(start_time) FILTER (WHERE kind = 'intubation') AS s1,
    first(value ORDER BY start_time, row_id) FILTER (WHERE kind = 'intubation' AND value IS NOT NULL) AS v1,
    min(start_time) FILTER (WHERE kind = 'invasive_ventilation') AS s2,
    first(value ORDER BY start_time, row_id) FILTER (WHERE kind = 'invasive_ventilation' AND value IS NOT NULL) AS v2,
    min(start_time) FILTER (WHERE kind = 'noninvasive_ventilation') AS s3,
    first(value ORDER BY start_time, row_id) FILTER (WHERE kind = 'noninvasive_ventilation' AND value IS NOT NULL) AS v3,
    min(start_time) FILTER (WHERE kind = 'ecmo') AS s4,
    first(value ORDER BY start_time, row_id) FILTER (WHERE kind = 'ecmo' AND value IS NOT NULL) AS v4
  FROM pe WHERE kind IN ('intubation','invasive_ventilation','noninvasive_ventilation','ecmo') GROUP BY stay_id),
fp AS (
  SELECT pg.stay_id,
    CAST(CAST(pg.s1 AS DATE) - CAST(a.admit_time AS DATE) AS INTEGER) AS intubation_DAYSTO, pg.v1 AS intubation_VALUE,
    CAST(CAST(pg.s2 AS DATE) - CAST(a.admit_time AS DATE) AS INTEGER) AS invasive_ventilation_DAYSTO, pg.v2 AS invasive_ventilation_VALUE,
    CAST(CAST(pg.s3 AS DATE) - CAST(a.admit_time AS DATE) AS INTEGER) AS noninvasive_ventilation_DAYSTO, pg.v3 AS noninvasive_ventilation_VALUE,
    CAST(CAST(pg.s4 AS DATE) - CAST(a.admit_time AS DATE) AS INTEGER) AS ecmo_DAYSTO, pg.v4 AS ecmo_VALUE
  FROM pg LEFT JOIN admissions a ON pg.stay_id = a.stay_id),
panel AS (
  SELECT pv.stay_id, pv.chart_date, CAST(pv.chart_date - CAST(sd.admit_time AS DATE) AS INTEGER) AS Day,
    pv."ALT", pv."AST", pv."Bilirubin", pv."CRP", pv."CVP", pv."Creatinine", pv."Diastolic_BP", pv."FiO2", pv."HCO3", pv."HR", pv."Haemoglobin", pv."Height_inches", pv."Mean_Arterial_Pressure", pv."PCO2", pv."PEEP_set", pv."PaCO2", pv."PaO2", pv."Plateau_Pressure", pv."Platelet_count", pv."Potassium", pv."RR", pv."SaO2", pv."Smoking", pv."Sodium", pv."Tidal", pv."Tidal_ml", pv."Total_PEEP", pv."Total_PEEP_cmH2O", pv."Weight_kg", pv."arterial_bp_diastolic", pv."bp_systolic", pv."pH", pv."sofa", pv."temperature_c",
    CASE WHEN pv.Height_inches * 0.0254 * pv.Height_inches * 0.0254 <> 0
         THEN pv.Weight_kg / ((pv.Height_inches * 0.0254) * (pv.Height_inches * 0.0254)) END AS BMI,
    CASE WHEN pv.FiO2 <> 0 THEN pv.PaO2 / pv.FiO2 END AS PaO2_FiO2,
    sd.DAYS_TO_DISCH, sd.DAYS_TO_DEATH, sd.DEATH, sd.AGE, sd.GENDER,
    coalesce(fl.Chronic_Kidney_Disease, 0) AS Chronic_Kidney_Disease, coalesce(fl.Obesity, 0) AS Obesity,
    coalesce(fl.Rheumatologic_Disorder, 0) AS Rheumatologic_Disorder, coalesce(fl.Heart_disease, 0) AS Heart_disease,
    coalesce(fl.Asthma, 0) AS Asthma,
    fp.intubation_DAYSTO, fp.intubation_VALUE, fp.invasive_ventilation_DAYSTO, fp.invasive_ventilation_VALUE,
    fp.noninvasive_ventilation_DAYSTO, fp.noninvasive_ventilation_VALUE, fp.ecmo_DAYSTO, fp.ecmo_VALUE
  FROM pv JOIN sd ON pv.stay_id = sd.stay_id
  LEFT JOIN fl ON pv.stay_id = fl.stay_id
  LEFT JOIN fp ON pv.stay_id = fp.stay_id),
static AS (
  SELECT stay_id,
    first(Weight_kg ORDER BY chart_date) FILTER (WHERE Weight_kg IS NOT NULL) AS Weight_kg,
    first(Height_inches ORDER BY chart_date) FILTER (WHERE Height_inches IS NOT NULL) AS Height_inches,
    first(BMI ORDER BY chart_date) FILTER (WHERE BMI IS NOT NULL) AS BMI
  FROM panel GROUP BY stay_id),
c1 AS (
  SELECT p."stay_id", p."chart_date", p."Day", p."ALT", p."AST", p."Bilirubin", p."CRP", p."CVP", p."Creatinine", p."Diastolic_BP", p."FiO2", p."HCO3", p."HR", p."Haemoglobin", p."Mean_Arterial_Pressure", p."PCO2", p."PEEP_set", p."PaCO2", p."PaO2", p."Plateau_Pressure", p."Platelet_count", p."Potassium", p."RR", p."SaO2", p."Smoking", p."Sodium", p."Tidal", p."Tidal_ml", p."Total_PEEP", p."Total_PEEP_cmH2O", p."arterial_bp_diastolic", p."bp_systolic", p."pH", p."sofa", p."temperature_c", p."PaO2_FiO2", p."DAYS_TO_DISCH", p."DAYS_TO_DEATH", p."DEATH", p."AGE", p."Chronic_Kidney_Disease", p."Obesity", p."Rheumatologic_Disorder", p."Heart_disease", p."Asthma", p."intubation_DAYSTO", p."intubation_VALUE", p."invasive_ventilation_DAYSTO", p."invasive_ventilation_VALUE", p."noninvasive_ventilation_DAYSTO", p."noninvasive_ventilation_VALUE", p."ecmo_DAYSTO", p."ecmo_VALUE", s.Weight_kg, s.Height_inches, s.BMI,
         CAST(coalesce(p.GENDER = 'M', false) AS INTEGER) AS GENDER
  FROM panel p JOIN static s ON p.stay_id = s.stay_id),
c3 AS (SELECT * FROM c1 WHERE coalesce("Day" >= 0, true) AND coalesce("ALT" >= 0, true) AND coalesce("AST" >= 0, true) AND coalesce("Bilirubin" >= 0, true) AND coalesce("CRP" >= 0, true) AND coalesce("CVP" >= 0, true) AND coalesce("Creatinine" >= 0, true) AND coalesce("Diastolic_BP" >= 0, true) AND coalesce("FiO2" >= 0, true) AND coalesce("HCO3" >= 0, true) AND coalesce("HR" >= 0, true) AND coalesce("Haemoglobin" >= 0, true) AND coalesce("Height_inches" >= 0, true) AND coalesce("Mean_Arterial_Pressure" >= 0, true) AND coalesce("PCO2" >= 0, true) AND coalesce("PEEP_set" >= 0, true) AND coalesce("PaCO2" >= 0, true) AND coalesce("PaO2" >= 0, true) AND coalesce("Plateau_Pressure" >= 0, true) AND coalesce("Platelet_count" >= 0, true) AND coalesce("Potassium" >= 0, true) AND coalesce("RR" >= 0, true) AND coalesce("SaO2" >= 0, true) AND coalesce("Smoking" >= 0, true) AND coalesce("Sodium" >= 0, true) AND coalesce("Tidal" >= 0, true) AND coalesce("Tidal_ml" >= 0, true) AND coalesce("Total_PEEP" >= 0, true) AND coalesce("Total_PEEP_cmH2O" >= 0, true) AND coalesce("Weight_kg" >= 0, true) AND coalesce("arterial_bp_diastolic" >= 0, true) AND coalesce("bp_systolic" >= 0, true) AND coalesce("pH" >= 0, true) AND coalesce("sofa" >= 0, true) AND coalesce("temperature_c" >= 0, true) AND coalesce("BMI" >= 0, true) AND coalesce("PaO2_FiO2" >= 0, true) AND coalesce("DAYS_TO_DISCH" >= 0, true) AND coalesce("DAYS_TO_DEATH" >= 0, true) AND coalesce("DEATH" >= 0, true) AND coalesce("AGE" >= 0, true) AND coalesce("GENDER" >= 0, true) AND coalesce("Chronic_Kidney_Disease" >= 0, true) AND coalesce("Obesity" >= 0, true) AND coalesce("Rheumatologic_Disorder" >= 0, true) AND coalesce("Heart_disease" >= 0, true) AND coalesce("Asthma" >= 0, true) AND coalesce("intubation_DAYSTO" >= 0, true) AND coalesce("intubation_VALUE" >= 0, true) AND coalesce("invasive_ventilation_DAYSTO" >= 0, true) AND coalesce("invasive_ventilation_VALUE" >= 0, true) AND coalesce("noninvasive_ventilation_DAYSTO" >= 0, true) AND coalesce("noninvasive_ventilation_VALUE" >= 0, true) AND coalesce("ecmo_DAYSTO" >= 0, true) AND coalesce("ecmo_VALUE" >= 0, true)),
c4 AS (SELECT stay_id, chart_date, Creatinine, HCO3, HR, Haemoglobin, Platelet_count, Potassium, RR, Sodium, Weight_kg, SaO2, DAYS_TO_DISCH, AGE, GENDER, Day, DEATH, Chronic_Kidney_Disease, Obesity, Heart_disease, Asthma FROM c3 WHERE "stay_id" IS NOT NULL AND "chart_date" IS NOT NULL AND "Creatinine" IS NOT NULL AND "HCO3" IS NOT NULL AND "HR" IS NOT NULL AND "Haemoglobin" IS NOT NULL AND "Platelet_count" IS NOT NULL AND "Potassium" IS NOT NULL AND "RR" IS NOT NULL AND "Sodium" IS NOT NULL AND "Weight_kg" IS NOT NULL AND "SaO2" IS NOT NULL AND "DAYS_TO_DISCH" IS NOT NULL AND "AGE" IS NOT NULL AND "GENDER" IS NOT NULL AND "Day" IS NOT NULL AND "DEATH" IS NOT NULL AND "Chronic_Kidney_Disease" IS NOT NULL AND "Obesity" IS NOT NULL AND "Heart_disease" IS NOT NULL AND "Asthma" IS NOT NULL),
ends AS (SELECT stay_id FROM c4 GROUP BY stay_id HAVING max(Day) = max(DAYS_TO_DISCH)),
c5 AS (SELECT * FROM c4 WHERE stay_id IN (SELECT stay_id FROM ends)),
st AS (SELECT avg(Creatinine) AS m_Creatinine, stddev_samp(Creatinine) AS s_Creatinine, avg(HCO3) AS m_HCO3, stddev_samp(HCO3) AS s_HCO3, avg(HR) AS m_HR, stddev_samp(HR) AS s_HR, avg(Haemoglobin) AS m_Haemoglobin, stddev_samp(Haemoglobin) AS s_Haemoglobin, avg(Platelet_count) AS m_Platelet_count, stddev_samp(Platelet_count) AS s_Platelet_count, avg(Potassium) AS m_Potassium, stddev_samp(Potassium) AS s_Potassium, avg(RR) AS m_RR, stddev_samp(RR) AS s_RR, avg(Sodium) AS m_Sodium, stddev_samp(Sodium) AS s_Sodium, avg(Weight_kg) AS m_Weight_kg, stddev_samp(Weight_kg) AS s_Weight_kg, avg(SaO2) AS m_SaO2, stddev_samp(SaO2) AS s_SaO2 FROM c5),
c6 AS (SELECT c5.* FROM c5, st WHERE (st.s_Creatinine IS NULL OR st.s_Creatinine = 0 OR abs(c5.Creatinine - st.m_Creatinine) / st.s_Creatinine < 4) AND (st.s_HCO3 IS NULL OR st.s_HCO3 = 0 OR abs(c5.HCO3 - st.m_HCO3) / st.s_HCO3 < 4) AND (st.s_HR IS NULL OR st.s_HR = 0 OR abs(c5.HR - st.m_HR) / st.s_HR < 4) AND (st.s_Haemoglobin IS NULL OR st.s_Haemoglobin = 0 OR abs(c5.Haemoglobin - st.m_Haemoglobin) / st.s_Haemoglobin < 4) AND (st.s_Platelet_count IS NULL OR st.s_Platelet_count = 0 OR abs(c5.Platelet_count - st.m_Platelet_count) / st.s_Platelet_count < 4) AND (st.s_Potassium IS NULL OR st.s_Potassium = 0 OR abs(c5.Potassium - st.m_Potassium) / st.s_Potassium < 4) AND (st.s_RR IS NULL OR st.s_RR = 0 OR abs(c5.RR - st.m_RR) / st.s_RR < 4) AND (st.s_Sodium IS NULL OR st.s_Sodium = 0 OR abs(c5.Sodium - st.m_Sodium) / st.s_Sodium < 4) AND (st.s_Weight_kg IS NULL OR st.s_Weight_kg = 0 OR abs(c5.Weight_kg - st.m_Weight_kg) / st.s_Weight_kg < 4) AND (st.s_SaO2 IS NULL OR st.s_SaO2 = 0 OR abs(c5.SaO2 - st.m_SaO2) / st.s_SaO2 < 4))
SELECT * FROM c6
