"""Column names and policy defaults shared by all jobs."""

EMPLOYEE_COL = "employee_id"
SNAPSHOT_COL = "snapshot_date"
LABEL_COL = "voluntary_exit_label"

# Composite keys that identify an employee snapshot and a (model family, feature cohort) pair.
SNAPSHOT_KEY_COLS = (EMPLOYEE_COL, SNAPSHOT_COL)
MODEL_COHORT_COLS = ("model_name", "cohort")

COHORTS = ("hris_only", "hybrid")
SEED = 42

# The serving model and cohort, and the probability at or above which an employee is flagged.
SERVING_MODEL = "GBM"
SERVING_COHORT = "hybrid"
FLAG_THRESHOLD = 0.18

# The model registry name, and the feature set that the serving model was trained on.
REGISTERED_MODEL_NAME = "exit-risk"
SERVING_FEATURE_SET = "fs-8"
