-- Per admitted stay: 0/1 flags of five chronic-condition code groups, exact code text.
SELECT a.stay_id,
  CAST(coalesce(max(d.icd9_code IN ('5851','5852','5853','5854','5855','5859')), false) AS INTEGER) AS Chronic_Kidney_Disease,
  CAST(coalesce(max(d.icd9_code IN ('27800','27801')), false) AS INTEGER) AS Obesity,
  CAST(coalesce(max(d.icd9_code IN ('7290')), false) AS INTEGER) AS Rheumatologic_Disorder,
  CAST(coalesce(max(d.icd9_code IN ('4292','4299')), false) AS INTEGER) AS Heart_disease,
  CAST(coalesce(max(d.icd9_code IN ('49300','49301','49302','49310','49311','49312','49320','49321','49322','49381','49382','49390','49391','49392')), false) AS INTEGER) AS Asthma
FROM admissions a LEFT JOIN diagnoses d ON a.stay_id = d.stay_id
GROUP BY a.stay_id
