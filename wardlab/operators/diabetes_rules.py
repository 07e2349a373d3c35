"""Clinical criteria for the type 2 diabetes phenotype. Codes match exactly; drug and test names are lowercase."""

# ICD-9 codes for type 1 diabetes: fifth digit 1 or 3, with any complication.
TYPE1_CODES = tuple(
    f"250.{complication}{kind}" for complication in range(10) for kind in (1, 3)
)

# ICD-9 codes for type 2 diabetes: uncomplicated, or complications 2 to 9 with no fifth digit or fifth digit 2.
TYPE2_CODES = (
    "250.00",
    "250.02",
    *(f"250.{complication}{kind}" for complication in range(2, 10) for kind in ("", 2)),
)

# Prefix shared by all ICD-9 codes for diabetes itself.
DIABETES_CODE_PREFIX = "250."

# ICD-9 codes for diabetes-related conditions, which exclude a patient from the control group.
RELATED_CODES = (
    "256.4",
    "277.7",
    "648",
    "648.01",
    "648.02",
    "648.03",
    "648.04",
    "648.81",
    "648.82",
    "648.83",
    "648.84",
    "790.2",
    "790.21",
    "790.22",
    "790.29",
    "791.5",
    "V77.1",
)

# Type 1 diabetes medications (insulins).
TYPE1_DRUGS = (
    "insulin aspart",
    "insulin detemir",
    "insulin glargine",
    "insulin lente",
    "insulin nph",
    "insulin reg",
    "insulin,ultralente",
    "lantus",
)

# Type 2 diabetes medications, as spelled in order systems. The trailing space in "glucatrol " is intentional.
TYPE2_DRUGS = (
    "acarbose",
    "acetohexamide",
    "actos",
    "amaryl",
    "avandia",
    "chlorpropamide",
    "diabanase",
    "diabeta",
    "diabetamide",
    "diabinase",
    "diabinese",
    "exenatide",
    "glimepiride",
    "glipizide",
    "glucatrol ",
    "glucotrol",
    "glucotrol xl",
    "glyburide",
    "glynase",
    "metformin",
    "micronase",
    "miglitol",
    "nateglinide",
    "pioglitazone",
    "prandin",
    "repaglinide",
    "rosiglitazone",
    "sitagliptin",
    "tolazamide",
    "tolbutamide",
    "troglitazone",
)

# Substring that identifies a glucose test by name.
GLUCOSE_TEST = "glucose"

# Lab results at or above these thresholds are abnormal (percent for A1c, mg/dL for glucose).
ABNORMAL_AT_OR_ABOVE = {
    "fasting blood glucose": 110.0,
    "fasting glucose": 110.0,
    "fasting plasma glucose": 110.0,
    "hba1c": 6.0,
    "hemoglobin a1c": 6.0,
}

# Lab results strictly above these thresholds are abnormal (mg/dL).
ABNORMAL_ABOVE = {"glucose": 110.0, "glucose, serum": 110.0}
