"""Cleaning steps between landing and analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tallyline.functions.names import ColumnNameCollision, normalized_names
from tallyline.schemas import APP_KEYS


class InvalidInput(ValueError):
    """A batch that must not be written: empty, or missing a required column."""


def fill_nulls(df: DataFrame) -> DataFrame:
    """Numeric NULL and NaN become 0 and text NULL becomes ''; other types are untouched."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.coalesce(F.nanvl(c, F.lit(0).cast(field.dataType)), F.lit(0).cast(field.dataType))
        elif isinstance(field.dataType, NumericType):
            c = F.coalesce(c, F.lit(0).cast(field.dataType))
        elif isinstance(field.dataType, StringType):
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def input_check(df: DataFrame, required: tuple[str, ...] = ("email", "request_id")) -> DataFrame:
    """One row: row_count, has_email, has_request_id and ok (non-empty and both columns present)."""
    names = set(df.columns)
    has = {c: c in names for c in required}
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    out = counted.select(
        "row_count",
        *[F.lit(v).alias(f"has_{c}") for c, v in has.items()],
    )
    ok = F.col("row_count") > 0
    for c in required:
        ok = ok & F.col(f"has_{c}")
    return out.withColumn("ok", ok)


def require_input(df: DataFrame, required: tuple[str, ...] = ("email", "request_id")) -> DataFrame:
    """Raises :class:`InvalidInput` unless the batch has rows and the required columns.

    Checks the schema first, then looks for a single row, so nothing is read in full.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise InvalidInput(f"input lacks required column(s): {', '.join(missing)}")
    if df.isEmpty():
        raise InvalidInput("input has no rows")
    return df


def normalize_columns(df: DataFrame) -> DataFrame:
    """Renames columns to lower case with spaces and '/' as '_', refusing collisions."""
    return df.toDF(*normalized_names(df.columns))


def header_names(headers: DataFrame) -> DataFrame:
    """Distinct raw header names (column ``raw_name``) with their normalised name.

    ``headers`` has one row per file with an array column ``names``. A file
    whose names collide after normalising raises :class:`ColumnNameCollision`.
    """
    exploded = headers.select("file_name", F.posexplode("names").alias("pos", "raw_name"))
    normalised = exploded.withColumn("name", F.translate(F.lower("raw_name"), " /", "__"))
    clashes = normalised.groupBy("file_name", "name").agg(F.count_distinct("pos").alias("n")).filter("n > 1")
    clash = clashes.limit(1).collect()
    if clash:
        raise ColumnNameCollision(f"file {clash[0]['file_name']!r} has two columns named {clash[0]['name']!r}")
    return normalised.select("raw_name", "name").distinct()


def applications(silver: DataFrame) -> DataFrame:
    """Distinct exact (email, request_id) pairs."""
    return silver.select(*APP_KEYS).distinct()


def applications_lowercase_email(silver: DataFrame) -> DataFrame:
    """Applications keyed by lower(trim(email)) and exact request_id, with row and variant counts."""
    return silver.groupBy(F.lower(F.trim("email")).alias("email"), "request_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(F.col("email")).alias("email_variants"),
    )


def dedupe_across_accounts(rows: DataFrame, customer: str = "email",
                           texts: tuple[str, ...] = ("date", "description", "deposits", "withdrawals"),
                           order: tuple[str, ...] = ("batch_id", "line_no")) -> DataFrame:
    """Keeps, per customer, only the first row (in ``order``) of each raw text combination.

    One grouped ``min_by`` per (customer, texts): partial aggregation removes
    repeats before the shuffle, and a customer holding a large share of the
    rows is split across its many distinct texts instead of landing in one
    task. NULL texts compare equal to each other.
    """
    keys = [customer, *texts]
    cols = rows.columns
    picked = rows.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("_row")
    )
    return picked.select("_row.*")
