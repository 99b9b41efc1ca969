"""Schemas of the loan tables and the limits their text columns must respect."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 19 business fields of a landing CSV line, in file order, with their raw types.
RAW_BUSINESS_FIELDS: list[tuple[str, str]] = [
    ("loan_id", "string"),
    ("customer_id", "string"),
    ("loan_status", "string"),
    ("current_loan_amount", "bigint"),
    ("term", "string"),
    ("credit_score", "bigint"),
    ("anual_income", "bigint"),
    ("years_in_current_job", "string"),
    ("home_ownership", "string"),
    ("purpose", "string"),
    ("monthly_debt", "double"),
    ("years_credit_history", "double"),
    ("months_since_last_delinquent", "string"),
    ("num_open_accounts", "bigint"),
    ("num_credit_problems", "bigint"),
    ("current_credit_balance", "bigint"),
    ("max_open_credit", "bigint"),
    ("bankruptcies", "string"),
    ("tax_liens", "string"),
]

RAW_BUSINESS_COLUMNS = [name for name, _ in RAW_BUSINESS_FIELDS]

# Maximum character length of each text column of the raw table (its varchar widths).
RAW_TEXT_WIDTHS: dict[str, int] = {
    "loan_id": 50,
    "customer_id": 50,
    "loan_status": 20,
    "term": 10,
    "years_in_current_job": 10,
    "home_ownership": 20,
    "purpose": 20,
    "months_since_last_delinquent": 5,
    "bankruptcies": 5,
    "tax_liens": 5,
    "source_file": 500,
}

AUDIT_COLUMNS = ["loaded_at", "source_file"]
LOAN_KEY = ["loan_id", "customer_id"]

_TYPES = {"string": StringType(), "bigint": LongType(), "double": DoubleType()}

RAW_LOAN_SCHEMA = StructType(
    [StructField(n, _TYPES[t], True) for n, t in RAW_BUSINESS_FIELDS]
    + [StructField("loaded_at", TimestampNTZType(), True), StructField("source_file", StringType(), True)]
)

# Columns holding a text sentinel ('NA') that become integers in the staged table.
SENTINEL_INT_COLUMNS = ["months_since_last_delinquent", "bankruptcies", "tax_liens"]

# Numeric columns of the raw table that the profiles summarise, in table order.
RAW_NUMERIC_COLUMNS = [
    "current_loan_amount", "credit_score", "anual_income", "monthly_debt", "years_credit_history",
    "num_open_accounts", "num_credit_problems", "current_credit_balance", "max_open_credit",
]

# Object-store notifications for the landing folder.
EVENT_SCHEMA = ("event_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, bucket string, "
                "object_key string, event_name string, size_bytes bigint, etag string")
