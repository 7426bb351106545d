"""Types for the columns of statement files, whose values arrive as text.

Each file's values settle a column's type in it: whole numbers, numbers or
text. Over all files the widest of these holds. A file is described by counts
that Spark aggregates, so a column of any length costs a few numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.names import normalize_name_column

# From the narrowest to the widest.
TYPES = ("bigint", "double", "string")
# Texts that stand for no value, besides the empty one.
MISSING = ("N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None")

_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def is_missing(value: Column) -> Column:
    """Whether a text has no value; an absent one has none."""
    return value.isNull() | F.trim(value).isin("", *MISSING)


def _rank(value: Column) -> Column:
    """Place in ``TYPES`` of the narrowest type that holds a text; NULL if it has no value."""
    text = F.trim(value)
    whole = text.rlike(_WHOLE) & text.try_cast("bigint").isNotNull()
    return F.when(~is_missing(value), F.when(whole, 0).when(text.rlike(_NUMBER), 1).otherwise(2))


def _named(rank: str) -> Column:
    return F.coalesce(*[F.when(F.col(rank) == k, name) for k, name in enumerate(TYPES)])


def column_types(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file and column of its header: file_name, column_name, file_type, common_type, missing.

    ``headers`` has file_name and names, ``lines`` the aligned lines of the
    files. ``file_type`` is NULL where a file has no value in the column,
    ``common_type`` then that of the other files, or string. Numbers with
    thousands commas and dates are text.
    """
    names = [c for c in lines.columns if c not in ("file_name", "seq")]
    held = headers.select("file_name", F.explode(F.transform("names", normalize_name_column)).alias("column_name"))
    if not names:
        return held.limit(0).selectExpr("file_name", "column_name", "'' AS file_type", "'' AS common_type", "0L AS missing")
    facts = lines.groupBy("file_name").agg(*[F.struct(F.max(_rank(F.col(c))).alias("rank"), F.count_if(is_missing(F.col(c))).alias("missing")).alias(c) for c in names])
    listed = facts.select("file_name", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.rank"), F.col(f"`{c}`.missing")) for c in names])))
    found = held.join(listed, ["file_name", "column_name"], "left")
    common = F.broadcast(listed.groupBy("column_name").agg(F.coalesce(F.max("rank"), F.lit(len(TYPES) - 1)).alias("widest")))  # one row per column name
    return found.join(common, "column_name", "left").select(
        "file_name", "column_name", _named("rank").alias("file_type"), F.coalesce(_named("widest"), F.lit("string")).alias("common_type"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"))


def typed_lines(lines: DataFrame, types: dict[str, str]) -> DataFrame:
    """The aligned lines with each column in its type; missing values are NULL, other text is unchanged."""
    def typed(name: str) -> Column:
        value = F.when(~is_missing(F.col(name)), F.col(name))
        return (value if types[name] == "string" else F.trim(value).cast(types[name])).alias(name)

    return lines.select("file_name", "seq", *[typed(c) for c in lines.columns if c in types])
