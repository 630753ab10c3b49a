"""Schemas, documented value domains and the segment keys of the loan lake."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a landed loan record, in table order.
LOAN_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("person_age", T.IntegerType()),
        T.StructField("person_income", T.IntegerType()),
        T.StructField("person_home_ownership", T.StringType()),
        T.StructField("person_emp_length", T.DoubleType()),
        T.StructField("loan_intent", T.StringType()),
        T.StructField("loan_grade", T.StringType()),
        T.StructField("loan_amnt", T.IntegerType()),
        T.StructField("loan_int_rate", T.DoubleType()),
        T.StructField("loan_status", T.IntegerType()),
        T.StructField("loan_percent_income", T.DoubleType()),
        T.StructField("cb_person_default_on_file", T.StringType()),
        T.StructField("cb_person_cred_hist_length", T.IntegerType()),
        T.StructField("application_ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("officer_notes", T.StringType()),
    ]
)
LOAN_COLUMNS = [f.name for f in LOAN_SCHEMA.fields]
DOUBLE_COLUMNS = [f.name for f in LOAN_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]

# Silver appends two labels to every kept loan record.
SILVER_COLUMNS = LOAN_COLUMNS + ["loan_status_label", "risk_bucket"]

# Columns of a raw CSV extract once parsed (no landing metadata).
FEED_LOAN_COLUMNS = [
    "loan_id", "person_age", "person_income", "person_home_ownership",
    "person_emp_length", "loan_intent", "loan_grade", "loan_amnt",
    "loan_int_rate", "loan_status", "loan_percent_income",
    "cb_person_default_on_file", "cb_person_cred_hist_length", "branch_id",
    "application_ts", "officer_notes",
]

# Servicing change feed.
UPDATE_COLUMNS = [
    "update_id", "loan_id", "event_ts", "ingested_at", "change_type",
    "new_status", "new_int_rate",
]

# The gold risk summary: one row per segment, columns in this order.
SEGMENT_KEYS = ["loan_grade", "risk_bucket", "loan_intent"]
GOLD_COLUMNS = SEGMENT_KEYS + [
    "total_loans", "paid_loans", "defaulted_loans", "default_rate_pct",
    "avg_loan_amount", "total_loan_amount", "avg_interest_rate",
    "avg_person_income", "avg_loan_percent_income", "high_default_flag",
]

# Documented value domains of the categorical loan columns.
GRADES = ["A", "B", "C", "D", "E", "F", "G"]
INTENTS = ["DEBTCONSOLIDATION", "EDUCATION", "HOMEIMPROVEMENT", "MEDICAL", "PERSONAL", "VENTURE"]
HOME_OWNERSHIP = ["RENT", "MORTGAGE", "OWN", "OTHER"]
RISK_BUCKETS = ["low", "medium", "high"]
DEFAULT_ON_FILE = ["Y", "N"]
CHANGE_TYPES = ["STATUS", "RATE", "WITHDRAW", "CORRECTION"]

# Cleaning rules of the silver layer.
MIN_AGE = 18
MAX_AGE = 100
MAX_EMP_LENGTH = 60.0
RISK_EDGES = (0.2, 0.4)  # loan-to-income: low below 0.2, medium below 0.4, high otherwise
HIGH_DEFAULT_PCT = 25  # a segment is flagged at a rounded default rate of 25% or more
