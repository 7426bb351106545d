"""Data quality and inspection: profiles, data tests, rerun reconciliation, previews and ad-hoc SQL."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import iso_day
from tallyline.functions.money import money_double
from tallyline.schemas import APP_KEYS


# Parts that tables are compared by.
DIGEST_PARTS = 4096


def profile_table(df: DataFrame) -> DataFrame:
    """Position, name, SQL type and non-NULL count of every column, from one aggregate pass."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").cast("long").alias("non_null"),
        )
        for i, field in enumerate(df.schema.fields)
    ])).alias("p"))
    return stacked.select("p.*")


def _blank(column: str) -> Column:
    return F.col(column).isNull() | (F.trim(column) == "")


def not_null_violations(silver: DataFrame, column: str = "request_id") -> DataFrame:
    """Rows whose column is NULL or blank (filled NULLs become '')."""
    return silver.filter(_blank(column))


def landing_quality(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row per landing batch: when it arrived, what of it was stored, and what of that cannot be used.

    ``silver`` holds the stored rows of ``bronze``. Rows that are not among
    them repeat what an earlier batch brought. A date is bad if typing cannot
    read it, an amount if it is not blank and no number. An application is new
    in the first batch that has any row of it. All counts come from aggregates
    per batch; only these few rows are then put in order.
    """
    landed = bronze.groupBy("batch_id").agg(F.max("loaded_at").alias("landed_at"), F.count("*").alias("rows_landed"))
    unreadable = [(F.trim(c) != "") & money_double(c).isNull() for c in ("withdrawals", "deposits", "balance")]
    stored_rows = silver.groupBy("batch_id").agg(
        F.count("*").alias("rows_stored"),
        F.count_if(iso_day("date").isNull()).alias("bad_dates"),
        F.count_if(_blank("request_id")).alias("blank_request_ids"),
        F.count_if(reduce(Column.__or__, [F.coalesce(u, F.lit(False)) for u in unreadable])).alias("unreadable_amounts"))
    first = bronze.groupBy(*[F.coalesce(k, F.lit("")).alias(k) for k in APP_KEYS]).agg(F.min("batch_id").alias("batch_id"))
    new = first.groupBy("batch_id").agg(F.count("*").alias("new_applications"))
    counted = landed.join(stored_rows, "batch_id", "left").join(new, "batch_id", "left").fillna(0)
    seconds = lambda c: F.unix_micros(F.col(c).cast("timestamp")) / 1e6
    since = seconds("landed_at") - F.lag(seconds("landed_at")).over(Window.orderBy("batch_id"))
    return counted.select(
        "batch_id", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), (since / 3600).alias("hours_since_previous"), "rows_landed", "rows_stored",
        (F.col("rows_landed") - F.col("rows_stored")).alias("rows_already_known"), "bad_dates", "blank_request_ids", "unreadable_amounts", "new_applications")


def data_test_summary(violations: DataFrame, test: str) -> dict:
    """The count of violating rows with pass or fail."""
    n = violations.count()
    return {"test": test, "failures": n, "status": "pass" if n == 0 else "fail"}


def _hashes(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of a row, in which NULLs count by their column."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    whole = [*columns, *[c.isNull() for c in columns]]
    return [F.xxhash64(*whole), F.xxhash64(F.lit("second"), *whole)]


def digests(df: DataFrame) -> DataFrame:
    """The rows of a table in 4,096 parts by hash, each as their number and the sums of their hashes: part, rows, first, second.

    The sums are the same in any order of the rows and count repeated rows, so
    tables with equal digests hold the same rows as often.
    """
    first, second = _hashes(df)
    hashed = df.select(F.pmod(first, F.lit(DIGEST_PARTS)).alias("part"), first.cast("decimal(38,0)").alias("first"), second.cast("decimal(38,0)").alias("second"))
    return hashed.groupBy("part").agg(F.count("*").alias("rows"), F.sum("first").alias("first"), F.sum("second").alias("second"))


def differing_rows(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that ``before`` holds more often than ``after``, and the reverse, each as often as it is in excess.

    Digests are compared first; only parts in which these differ are opened.
    Equal tables are read once each and move no rows.
    """
    after = after.select(*before.columns)
    old, new = (digests(df).select("part", F.struct("rows", "first", "second").alias(name)) for df, name in ((before, "old"), (after, "new")))
    parts = [r.part for r in old.join(new, "part", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("part").collect()]
    opened = [df.where(F.pmod(_hashes(df)[0], F.lit(DIGEST_PARTS)).isin(parts)) if parts else df.limit(0) for df in (before, after)]
    return opened[0].exceptAll(opened[1]), opened[1].exceptAll(opened[0])


def reconcile(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Row counts before and after a rerun, with multiset differences both ways, per table."""
    counts = []
    for name, old in before.items():
        new = after[name]
        counts.append((name, old.count(), new.count(), *[rows.count() for rows in differing_rows(old, new)]))
    spark = next(iter(before.values())).sparkSession
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint, only_before bigint, only_after bigint")


def preview_rows(df: DataFrame, order: list, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a stated order."""
    return df.orderBy(*order).limit(n)


# Statements that only list or describe; everything else must be a query.
LISTING = re.compile(r"^\s*(show|describe|desc|explain)\b", re.IGNORECASE)


class ReadOnlyViolation(ValueError):
    """A statement other than a query was submitted to the read-only SQL runner."""


def run_query(spark: SparkSession, sql_text: str) -> DataFrame:
    """Runs one read-only SQL statement over the registered models; other statements are refused.

    Spark's parser decides: only a query can stand in parentheses, whatever
    its first word is, and a semicolon inside a text is no second statement.
    """
    text = sql_text.strip().rstrip("; \n\t")
    if not LISTING.match(text):
        try:
            spark.sql(f"SELECT * FROM (\n{text}\n)")
        except ParseException as error:
            raise ReadOnlyViolation("only a single read-only query is allowed") from error
    return spark.sql(text)


def list_tables(spark: SparkSession) -> list[str]:
    """Names of the tables and views registered in the session."""
    return sorted(t.name for t in spark.catalog.listTables())
