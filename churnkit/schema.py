"""Column layout, rules and codes of the churn configuration.

The operators take column names and rules as arguments; this module holds the
defaults for the telecom churn tables.
"""

from __future__ import annotations

# Raw features in their table order.
RAW_FEATURES = [
    "gender", "age", "partner", "dependents", "tenure_months", "monthly_charges",
    "contract_type", "payment_method", "paperless_billing", "internet_service",
    "online_security", "tech_support", "num_tickets",
]
DERIVED_FEATURES = ["senior_citizen", "total_charges", "ticket_rate"]
# All 16 features in table order (raw, then derived).
TABLE_FEATURES = RAW_FEATURES + DERIVED_FEATURES
LABEL = "churn"

# Features z-scored before the trees, in model order.
SCALED_FEATURES = ["age", "tenure_months", "monthly_charges", "total_charges", "ticket_rate"]
# Features passed to the trees unchanged, in model order.
PASSTHROUGH_FEATURES = [
    "gender", "partner", "dependents", "senior_citizen", "contract_type", "payment_method",
    "paperless_billing", "internet_service", "online_security", "tech_support", "num_tickets",
]
MODEL_FEATURES = [f"{c}_z" for c in SCALED_FEATURES] + PASSTHROUGH_FEATURES
MODEL_FEATURE_NAMES = SCALED_FEATURES + PASSTHROUGH_FEATURES

# Training-table types: every raw feature is a long except monthly charges.
DOUBLE_FEATURES = {"monthly_charges"}

# Training rules: allowed sets and ranges (inclusive unless noted).
DOMAIN_SETS = {
    "gender": (0, 1),
    "partner": (0, 1),
    "dependents": (0, 1),
    "paperless_billing": (0, 1),
    "online_security": (0, 1),
    "tech_support": (0, 1),
    "churn": (0, 1),
    "contract_type": (0, 1, 2),
    "internet_service": (0, 1, 2),
    "payment_method": (0, 1, 2, 3),
}
# (low, high, low_inclusive, high_inclusive)
DOMAIN_RANGES = {
    "age": (18, 100, True, True),
    "tenure_months": (0, 120, True, True),
    "monthly_charges": (0, 500, False, False),
    "num_tickets": (0, 50, True, True),
}

# Request model: these four are numbers, the other nine integers.
REQUEST_DOUBLE_FIELDS = {"age", "tenure_months", "monthly_charges", "num_tickets"}

# Display labels of the raw features.
FEATURE_LABELS = {
    "gender": "Gender",
    "age": "Age",
    "partner": "Partner",
    "dependents": "Dependents",
    "tenure_months": "Tenure",
    "monthly_charges": "Monthly Charges",
    "contract_type": "Contract",
    "payment_method": "Payment Method",
    "paperless_billing": "Paperless Billing",
    "internet_service": "Internet Service",
    "online_security": "Online Security",
    "tech_support": "Tech Support",
    "num_tickets": "Support Tickets",
}
# Display labels of category codes.
YES_NO = {0: "No", 1: "Yes"}
VALUE_LABELS = {
    "gender": {0: "Male", 1: "Female"},
    "partner": YES_NO,
    "dependents": YES_NO,
    "paperless_billing": YES_NO,
    "online_security": YES_NO,
    "tech_support": YES_NO,
    "contract_type": {0: "Monthly", 1: "Annual", 2: "Biennial"},
    "payment_method": {0: "Bank Transfer", 1: "Credit Card", 2: "E-Check", 3: "Mailed Check"},
    "internet_service": {0: "None", 1: "DSL", 2: "Fiber Optic"},
}

# Risk tiers: (name, lowest probability, suggested action), highest first.
RISK_TIERS = [("High", 0.6, "urgent action"), ("Medium", 0.35, "monitor"), ("Low", 0.0, "cross-sell")]

# Churn rate shown when a model version has none recorded.
DEFAULT_BASELINE_CHURN_RATE = 0.33

# Leave-one-out contributions: keep |c| above this, round, keep this many.
CONTRIBUTION_MIN_ABS = 0.003
CONTRIBUTION_DIGITS = 4
CONTRIBUTION_TOP_K = 8
KEY_DRIVER_COUNT = 6

# Release gate.
MIN_F1 = 0.72
