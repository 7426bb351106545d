"""Small hand-built inputs for the tests. All names, emails and ids are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tallyline.schemas import BRONZE_COLUMNS, STATEMENT_COLUMNS

BRONZE_SCHEMA = StructType(
    [StructField("batch_id", LongType()), StructField("line_no", LongType()), StructField("loaded_at", TimestampNTZType())]
    + [StructField(c, StringType()) for c in STATEMENT_COLUMNS]
    + [StructField("amount", DoubleType()), StructField("type", StringType()), StructField("account_id", StringType())]
)

LOADED = dt.datetime(2024, 3, 1, 6, 0, 0)


def txn(**values) -> dict:
    """One bronze row; unspecified text columns are '' and the application is made up."""
    row = {c: "" for c in STATEMENT_COLUMNS}
    row.update(email="pat@example.test", request_id="R1", login_id="L1", account_id="A1")
    row.update(batch_id=1, line_no=1, loaded_at=LOADED, amount=0.0, type="debit")
    row.update(values)
    return row


def bronze(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [tuple(r.get(c) for c in BRONZE_COLUMNS) for r in rows]
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def numbered(rows: list[dict], batch_id: int = 1) -> list[dict]:
    """Puts the rows in one landing batch, numbering lines in list order."""
    return [dict(r, batch_id=batch_id, line_no=i) for i, r in enumerate(rows, 1)]
