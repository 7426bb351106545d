"""The account registry: one nested record per registered bank account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tallyline.functions.names import is_blank

# Schema of the registry as landed: nested balance and holder records.
REGISTRY_SCHEMA = StructType([
    StructField("entry_no", LongType()),
    StructField("account_id", StringType()),
    StructField("account_number", StringType()),
    StructField("account_type", StringType()),
    StructField("balance", StructType([StructField("current", DoubleType())])),
    StructField("holder", StructType([StructField("name", StringType()), StructField("email", StringType())])),
    StructField("institution", StringType()),
    StructField("statement_file", StringType()),
])

ACCOUNT_COLUMNS = [
    "entry_no", "account_id", "account_number", "account_type", "current_balance",
    "holder_name", "holder_email", "institution", "statement_file",
]


def read_accounts(registry: DataFrame) -> DataFrame:
    """One flat row per registry entry; a NULL struct gives NULL fields; text kept exactly."""
    return registry.select(
        "entry_no", "account_id", "account_number", "account_type",
        F.col("balance.current").alias("current_balance"),
        F.col("holder.name").alias("holder_name"),
        F.col("holder.email").alias("holder_email"),
        "institution", "statement_file",
    )


def read_registry_json(spark: SparkSession, path: str) -> DataFrame:
    """Reads a registry document ``{"accounts": [...]}``; a missing or malformed file gives no accounts."""
    doc_schema = StructType([StructField("accounts", ArrayType(REGISTRY_SCHEMA))])
    try:
        doc = spark.read.schema(doc_schema).option("multiLine", "true").option("mode", "DROPMALFORMED").json(path)
    except Exception:
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    return doc.select(F.inline(F.coalesce("accounts", F.array().cast(ArrayType(REGISTRY_SCHEMA)))))


def usable_accounts(accounts: DataFrame) -> DataFrame:
    """Entries that can be ingested: account_id and account_number present and not blank."""
    return accounts.filter(~is_blank("account_id") & ~is_blank("account_number"))
