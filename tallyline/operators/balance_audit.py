"""Finds altered or incomplete statement files by their balances.

Each balance of a statement follows from the one before and the transactions
between. Where it does not, lines were changed, left out or added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.functions.money import EXACT, money_exact
from tallyline.functions.names import normalize_name_column
from tallyline.sources.statement_files import csv_records, field_named

# Columns whose amounts raise a balance, and those that lower it.
RAISING = ("deposits", "credit", "amount")
LOWERING = ("withdrawals", "debit")


def _amount(name: str) -> Column:
    return money_exact(field_named(name, "names"))


def audit_balances(files: DataFrame) -> DataFrame:
    """One row for each statement file with the balances that do not follow from the ones before.

    Every readable balance after the first, in the order of time, must be the
    readable one before it plus the changes of all lines since. Files list
    their lines oldest or newest first; the direction with fewer breaks counts,
    and the order of the file if both have as many. Amounts are compared as
    decimals with up to 19 digits before and 8 after the point.

    With ``sum`` as the changes of all lines up to one, oldest-first files keep
    ``balance - sum`` the same from line to line, and newest-first files
    ``balance + sum - change``. So one running sum checks both directions.
    """
    none = F.lit(0).cast(EXACT)
    effect = [(name, 1) for name in RAISING] + [(name, -1) for name in LOWERING]
    change = sum((F.coalesce(_amount(name), none) * F.lit(sign) for name, sign in effect), none)
    # The header, line 0, keeps files without lines.
    lines = csv_records(files).withColumn("names", F.transform("header", normalize_name_column)).select(
        "file_name", "seq", F.when(F.col("seq") > 0, change).otherwise(none).cast("decimal(28,8)").alias("change"), F.when(F.col("seq") > 0, _amount("balance")).alias("balance"))

    in_file = Window.partitionBy("file_name").orderBy("seq")
    lines = lines.withColumn("sum", F.sum("change").over(in_file.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(35,8)"))
    kept = F.struct("seq", (F.col("balance") - F.col("sum")).alias("oldest_first"), (F.col("balance") + (F.col("sum") - F.col("change"))).alias("newest_first"))
    lines = lines.select("file_name", "seq", F.when(F.col("balance").isNotNull(), kept).alias("own"))
    before = F.last("own", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    pairs = lines.withColumn("before", before)

    def found(direction: str, line: str) -> Column:
        gap = F.col(f"own.{direction}") - F.col(f"before.{direction}")
        return F.struct(F.count_if(gap != 0).alias("breaks"), F.coalesce(F.max(F.abs(gap)).cast("double"), F.lit(0.0)).alias("largest_gap"),
                        F.min(F.when(gap != 0, F.col(line))).alias("first_break_seq")).alias(direction)

    audited = pairs.groupBy("file_name").agg(
        F.count_if(F.col("seq") > 0).alias("lines"), F.count_if(F.col("own").isNotNull() & F.col("before").isNotNull()).alias("checked"),
        found("oldest_first", "own.seq"), found("newest_first", "before.seq"))
    reversed_ = F.col("newest_first.breaks") < F.col("oldest_first.breaks")
    return audited.withColumn("chosen", F.when(reversed_, F.col("newest_first")).otherwise(F.col("oldest_first"))).select(
        "file_name", "lines", reversed_.alias("newest_first"), "checked", "chosen.breaks", "chosen.largest_gap", "chosen.first_break_seq")
