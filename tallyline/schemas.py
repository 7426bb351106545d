"""Column lists and types of the lake tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The application key: one loan application is one customer email and one data pull.
APP_KEYS = ["email", "request_id"]

# The insert-only merge key of silver (compared as exact text).
MERGE_KEYS = ["email", "request_id", "date", "description"]

# The 22 statement columns every silver row carries, in table order.
STATEMENT_COLUMNS = [
    "username", "email", "address", "financial_institution", "employer_name",
    "login_id", "request_id", "request_date_time", "request_status", "days_detected", "tag",
    "account_name", "account_number", "account_type", "account_balance",
    "date", "description", "category", "subcategory", "withdrawals", "deposits", "balance",
]

# Landing lineage columns in front of the statement columns in bronze.
LINEAGE_COLUMNS = ["batch_id", "line_no", "loaded_at"]

# Columns the statement API adds to each landed transaction.
API_COLUMNS = ["amount", "type", "account_id"]

BRONZE_COLUMNS = LINEAGE_COLUMNS + STATEMENT_COLUMNS + API_COLUMNS

ANCHOR_COLUMNS = [
    "most_recent_statement_date",
    "most_recent_statement_date_minus_30d",
    "most_recent_statement_date_minus_60d",
    "most_recent_statement_date_minus_90d",
    "most_recent_statement_date_minus_180d",
    "most_recent_statement_date_minus_365d",
]

# Typed transaction columns of the enriched model, in order.
ENRICHED_COLUMNS = (
    [c if c != "request_date_time" else "request_datetime" for c in STATEMENT_COLUMNS]
    + ["is_revenue", "is_debit"]
    + ANCHOR_COLUMNS
)

DAILY_COLUMNS = [
    "email", "request_id", "date", "revised_average_balance", "daily_revenue", "weekly_revenue",
] + ANCHOR_COLUMNS

# The 21 columns of the credit metrics model, in order.
METRICS_COLUMNS = [
    "request_id", "email",
    "revenue_total_credit", "revenue_total", "revenue_recent_90d", "revenue_91_to_180d",
    "debits_total", "debits_recent_90d", "debits_91_to_180d",
    "credit_card_payments", "credit_card_recent_90d", "credit_card_91_to_180d",
    "average_daily_balance_across_bank_accounts", "most_recent_balance_across_bank_accounts",
    "estimated_annual_revenue", "average_daily_balance", "average_daily_revenue",
    "average_daily_expense", "smart_revenue", "existing_debt_payments_consideration",
    "average_weekly_revenue",
]

# Metrics that are placeholders in the credit policy and always 0.
ZERO_METRICS = [
    "credit_card_payments", "credit_card_recent_90d", "credit_card_91_to_180d",
    "existing_debt_payments_consideration",
]

LEDGER_SCHEMA = StructType([
    StructField("email", StringType()),
    StructField("request_id", StringType()),
    StructField("status", StringType()),
    StructField("updated_at", TimestampNTZType()),
])

# Fields of the decision service's response ``data`` object, with their types.
DECISION_FIELDS: list[tuple[str, type]] = [
    ("average_risk_score", DoubleType),
    ("average_daily_balance_to_estimated_monthly_revenue", DoubleType),
    ("debt_revenue_ratio", DoubleType),
    ("change_in_estimated_bank_revenue_qoq", DoubleType),
    ("current_balance_to_avg_balance_in_last_6_months", DoubleType),
    ("monthly_burn", DoubleType),
    ("runway_months", DoubleType),
    ("debt_maximum_capacity", DoubleType),
    ("debt_used", DoubleType),
    ("debt_remaining_capacity", DoubleType),
    ("debt_guardrail", DoubleType),
    ("credit_limit", DoubleType),
    ("credit_approval_amount", DoubleType),
    ("average_weekly_revenue", DoubleType),
    ("average_calculated_daily_revenue", DoubleType),
    ("daily_withdrawal", DoubleType),
    ("card_max_approval_amount", DoubleType),
    ("card_approval_amount", DoubleType),
    ("risk_tier", StringType),
    ("length_multiplier_in_weeks", DoubleType),
    ("repayment_frequency", StringType),
    ("capital_max_approval_amount", DoubleType),
    ("capital_mca_approval_amount", DoubleType),
    ("capital_approval_amount", DoubleType),
]

# The six risk factors the scoring policy reads.
RISK_FACTORS = [
    "average_daily_balance_to_estimated_monthly_revenue",
    "debt_revenue_ratio",
    "change_in_estimated_bank_revenue_qoq",
    "current_balance_to_avg_balance_in_last_6_months",
    "monthly_burn",
    "runway_months",
]

STATEMENT_TRANSACTION_TYPE = StructType([
    StructField("seq", LongType()),
    StructField("date", StringType()),
    StructField("description", StringType()),
    StructField("withdrawals", StringType()),
    StructField("deposits", StringType()),
    StructField("amount", DoubleType()),
    StructField("type", StringType()),
    StructField("balance", StringType()),
])

NESTED_TRANSACTIONS_TYPE = ArrayType(STATEMENT_TRANSACTION_TYPE)

__all__ = [
    "ANCHOR_COLUMNS", "API_COLUMNS", "APP_KEYS", "BRONZE_COLUMNS", "BooleanType", "DAILY_COLUMNS",
    "DECISION_FIELDS", "ENRICHED_COLUMNS", "IntegerType", "LEDGER_SCHEMA", "LINEAGE_COLUMNS",
    "MERGE_KEYS", "METRICS_COLUMNS", "NESTED_TRANSACTIONS_TYPE", "RISK_FACTORS", "STATEMENT_COLUMNS",
    "STATEMENT_TRANSACTION_TYPE", "ZERO_METRICS",
]
