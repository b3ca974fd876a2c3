"""Column names, types and constants for the provider data."""

# The 13 core columns of the public provider file, in storage order.
NPI = "rndrng_npi"
NAME = "rndrng_prvdr_last_org_name"
SPECIALTY = "rndrng_prvdr_type"
STATE = "rndrng_prvdr_state_abrvtn"
PAYMENT = "tot_mdcr_pymt_amt"
CHARGED = "tot_sbmtd_chrg"
ALLOWED = "tot_mdcr_alowd_amt"
BENEFICIARIES = "tot_benes"
SERVICES = "tot_srvcs"
CONDITIONS = {
    "diabetes": "bene_cc_ph_diabetes_v2_pct",
    "hypertension": "bene_cc_ph_hypertension_v2_pct",
    "hf_nonihd": "bene_cc_ph_hf_nonihd_v2_pct",
    "ckd": "bene_cc_ph_ckd_v2_pct",
}
PERCENTAGES = tuple(CONDITIONS.values())

# Additional columns in the raw table.
YEAR = "data_year"
ENTITY = "rndrng_prvdr_ent_cd"
AGE = "bene_avg_age"
RISK_SCORE = "bene_avg_risk_scre"
COPD = "bene_cc_ph_copd_v2_pct"

# A provider is high-cost when paid strictly more than this many dollars in a year.
HIGH_COST_THRESHOLD = 1033737
# The quantile analysts use to derive the equivalent threshold from the table being analyzed.
HIGH_COST_QUANTILE = 0.99
OUTLIER = "is_high_cost_outlier"

# Service counts at or above this limit overflow the processed table's int column and are treated
# as data entry errors.
SERVICE_LIMIT = 2**31

# Load statuses.
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"

CORE_TYPES = {
    NPI: "bigint",
    NAME: "string",
    SPECIALTY: "string",
    STATE: "string",
    PAYMENT: "double",
    CHARGED: "double",
    ALLOWED: "double",
    BENEFICIARIES: "bigint",
    SERVICES: "double",
    **dict.fromkeys(PERCENTAGES, "double"),
}
CORE_COLUMNS = tuple(CORE_TYPES)

PROCESSED_TYPES = {**CORE_TYPES, SERVICES: "int", OUTLIER: "boolean"}
