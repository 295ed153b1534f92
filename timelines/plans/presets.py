"""Constants of the two clinical sources: code groups, feature lists, settings."""

from __future__ import annotations

from timelines.operators.boosting import TreeSettings

# Diagnosis code groups, matched on the exact code text.
DIAGNOSIS_GROUPS: dict[str, list[str]] = {
    "Chronic Kidney Disease": ["5851", "5852", "5853", "5854", "5855", "5859"],
    "Obesity": ["27800", "27801"],
    "Rheumatologic Disorder": ["7290"],
    "Heart disease": ["4292", "4299"],
    "Asthma": ["49300", "49301", "49302", "49310", "49311", "49312", "49320", "49321",
               "49322", "49381", "49382", "49390", "49391", "49392"],
}

# Procedure kinds, in the order their columns are emitted.
PROCEDURE_KINDS = ["intubation", "invasive_ventilation", "noninvasive_ventilation", "ecmo"]

# Source tables named in the dictionary's links_to column.
CHART_SOURCE = "chartevents"
PROCEDURE_SOURCE = "procedureevents"

# The ten daily measurements of the cohort.
COHORT_MEASUREMENTS = ["Creatinine", "HCO3", "HR", "Haemoglobin", "Platelet_count", "Potassium",
                       "RR", "Sodium", "Weight_kg", "SaO2"]

# Cohort columns, in output order.
COHORT_COLUMNS = (["stay_id", "chart_date"] + COHORT_MEASUREMENTS
                  + ["DAYS_TO_DISCH", "AGE", "GENDER", "Day", "DEATH",
                     "Chronic_Kidney_Disease", "Obesity", "Heart_disease", "Asthma"])

# Model features of the intensive-care cohort: the ten measurements, age,
# gender and four diagnosis flags (not the rheumatologic one).
COHORT_MODEL_FEATURES = COHORT_MEASUREMENTS + ["AGE", "GENDER", "Chronic_Kidney_Disease",
                                               "Obesity", "Heart_disease", "Asthma"]

# Rows further than this many deviations from a measurement's mean are outliers.
OUTLIER_LIMIT = 4.0

# Columns carried over from the first non-missing day of a stay.
STATIC_COLUMNS = ["Weight_kg", "Height_inches", "BMI"]

# Derived measures: name, required inputs, and how to compute them.
DERIVED_MEASURES = {
    "BMI": ("bmi", ["Weight_kg", "Height_inches"]),
    "PaO2_FiO2": ("oxygenation_ratio", ["PaO2", "FiO2"]),
    "RSC": ("compliance", ["Tidal_ml", "Plateau_Pressure_cmH2O", "Total_PEEP_cmH2O"]),
}

# Registry: source names mapped to the cohort's names.
REGISTRY_RENAMES = {
    "pin": "HADM_ID", "day": "Day", "serum_creatinine": "Creatinine",
    "haemoglobin": "Haemoglobin", "platelet_count": "Platelet_count", "sao2": "SaO2",
    "ph": "pH", "weight": "Weight_kg", "age_five_year_intervals": "AGE",
    "final_outcome_death": "DEATH", "comorbidity_obesity": "Obesity",
    "comorbidity_asthma": "Asthma", "comorbidity_chronic_cardiac_disease": "Heart_disease",
    "comorbidity_chronic_kidney_disease": "Chronic_Kidney_Disease",
}

# The nine daily registry measurements, by source name.
REGISTRY_DAILY_MEASUREMENTS = ["serum_creatinine", "haemoglobin", "platelet_count", "glucose",
                               "sao2", "systolic_pressure", "diastolic_pressure",
                               "blood_urea_nitrogen", "ph"]

# The registry's sixteen model features, in matrix order.
REGISTRY_FEATURES = ["Creatinine", "Haemoglobin", "Platelet_count", "glucose", "SaO2",
                     "systolic_pressure", "diastolic_pressure", "blood_urea_nitrogen", "pH",
                     "Weight_kg", "AGE", "GENDER", "Obesity", "Asthma", "Heart_disease",
                     "Chronic_Kidney_Disease"]

# Model features that the intensive-care cohort and the registry both have.
SHARED_FEATURES = ["Creatinine", "Haemoglobin", "Platelet_count", "SaO2", "Weight_kg", "AGE", "GENDER",
                   "Obesity", "Asthma", "Heart_disease", "Chronic_Kidney_Disease"]

# Display names of the registry features where they differ from the column.
DISPLAY_NAMES = {"Heart_disease": "Heart disease",
                 "Chronic_Kidney_Disease": "Chronic Kidney Disease"}

# Registry sequences stop before this day index.
REGISTRY_MAX_DAY = 50

# Shares of entities held out for testing.
COHORT_TEST_SHARE = 0.2
REGISTRY_TEST_SHARE = 0.3

# Boosted-tree settings of the death model.
TREE_SETTINGS = TreeSettings(step_size=0.05, max_iter=1000, max_depth=5, col_share=0.4, row_share=1.0)

# Recurrent model settings.
SEQUENCE_MODEL = {"units": 128, "learning_rate": 0.0005, "epsilon": 1e-8,
                  "epochs_cohort": 70, "epochs_registry": 30}


def settings() -> dict[str, str]:
    """Every setting of this module as it stands now, for the keys of written stages."""
    return {name: repr(value) for name, value in globals().items() if name.isupper() and not name.startswith("_")}
