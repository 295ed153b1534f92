-- Admitted stays carrying each chronic-condition group.
WITH f AS (
  SELECT a.stay_id,
    coalesce(max(d.icd9_code IN ('5851','5852','5853','5854','5855','5859')), false) AS ckd,
    coalesce(max(d.icd9_code IN ('27800','27801')), false) AS ob,
    coalesce(max(d.icd9_code IN ('7290')), false) AS rh,
    coalesce(max(d.icd9_code IN ('4292','4299')), false) AS hd,
    coalesce(max(d.icd9_code IN ('49300','49301','49302','49310','49311','49312','49320','49321','49322','49381','49382','49390','49391','49392')), false) AS ast
  FROM admissions a LEFT JOIN diagnoses d ON a.stay_id = d.stay_id GROUP BY a.stay_id)
SELECT 'Chronic Kidney Disease' AS group_name, count(*) FILTER (WHERE ckd) AS n_stays FROM f
UNION ALL SELECT 'Obesity', count(*) FILTER (WHERE ob) FROM f
UNION ALL SELECT 'Rheumatologic Disorder', count(*) FILTER (WHERE rh) FROM f
UNION ALL SELECT 'Heart disease', count(*) FILTER (WHERE hd) FROM f
UNION ALL SELECT 'Asthma', count(*) FILTER (WHERE ast) FROM f
