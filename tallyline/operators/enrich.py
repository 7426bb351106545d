"""Typing silver transactions and attaching anchor dates.

``typed_transactions`` is the engine's internal transaction frame: silver rows
whose date is an ISO day, with money as exact cents and the flags used by every
metric. ``enriched_transactions`` is the published model built from it, with
each row's login anchor (``most_recent_statement_date``) and lookback cutoffs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.config import stored_lookup
from tallyline.functions.dates import LOOKBACK_DAYS, cutoff_columns, day_start, iso_day
from tallyline.functions.money import money_cents, money_double
from tallyline.schemas import ENRICHED_COLUMNS, STATEMENT_COLUMNS

MONEY_TEXT_COLUMNS = ["account_balance", "withdrawals", "deposits", "balance"]


def typed_transactions(silver: DataFrame) -> DataFrame:
    """Silver rows with an ISO-day date, typed.

    Keeps ``batch_id`` and ``line_no`` (the landing order, used to break ties),
    the 22 statement columns with ``request_date_time`` renamed to
    ``request_datetime``, ``day`` (the transaction's date), money as
    ``<name>_cents`` longs and as doubles, and the two direction flags.
    """
    day = iso_day("date")
    cols = [F.col("batch_id"), F.col("line_no")]
    for c in STATEMENT_COLUMNS:
        if c == "request_date_time":
            cols.append(F.col(c).alias("request_datetime"))
        elif c == "date":
            cols.append(F.col("day"))
        elif c in MONEY_TEXT_COLUMNS:
            cols += [money_double(c).alias(c), money_cents(c).alias(f"{c}_cents")]
        else:
            cols.append(F.col(c))
    typed = silver.withColumn("day", day).filter(F.col("day").isNotNull()).select(*cols)
    return typed.withColumns({
        "is_revenue": F.col("deposits") > 0,
        "is_debit": F.col("withdrawals") > 0,
    })


def quarantined_rows(silver: DataFrame) -> DataFrame:
    """Silver rows whose date is not an ISO day, with the reason ``bad_date``."""
    return silver.filter(iso_day("date").isNull()).select(
        "batch_id", "line_no", "email", "request_id", "date", F.lit("bad_date").alias("reason")
    )


def login_anchor_days(typed: DataFrame) -> DataFrame:
    """The latest transaction day of every login (exact text), over all its requests.

    A plain grouped maximum: partial aggregation runs before the shuffle, so a
    login holding a large share of the rows costs no more than any other.
    """
    return typed.groupBy("login_id").agg(F.max("day").alias("anchor_day"))


def anchor_dates(typed: DataFrame) -> DataFrame:
    """One row per login: its most recent statement date and number of requests."""
    return typed.groupBy("login_id").agg(
        day_start(F.max("day")).alias("most_recent_statement_date"),
        F.countDistinct("request_id").alias("requests"),
    )


def with_anchor_columns(df: DataFrame, anchor_day: str = "anchor_day") -> DataFrame:
    """Adds the six published anchor columns computed from an anchor day column."""
    return df.withColumns(
        {"most_recent_statement_date": day_start(anchor_day)}
        | {f"most_recent_statement_date_minus_{n}d": F.date_sub(F.col(anchor_day), n) for n in LOOKBACK_DAYS}
    )


def enriched_rows(typed: DataFrame, login_anchors: DataFrame | None = None) -> DataFrame:
    """Typed rows joined to their login's anchor day (internal, keeps lineage and cents).

    ``login_anchors`` (login_id, anchor_day) may be given when already reduced,
    for instance from the per-day table; otherwise it is aggregated here. The
    anchors are a written table before the join: only then can Spark split the
    rows of a login that holds a large share of them.
    """
    anchors = stored_lookup(login_anchors if login_anchors is not None else login_anchor_days(typed), "login-anchors")
    return typed.join(anchors, "login_id")


def enriched_transactions(silver: DataFrame, keep_lineage: bool = False,
                          login_anchors: DataFrame | None = None) -> DataFrame:
    """The 30-column enriched model (optionally led by ``batch_id`` and ``line_no``)."""
    rows = with_anchor_columns(enriched_rows(typed_transactions(silver), login_anchors))
    out = []
    for c in ENRICHED_COLUMNS:
        if c == "date":
            out.append(day_start("day").alias("date"))
        else:
            out.append(F.col(c))
    lineage = [F.col("batch_id"), F.col("line_no")] if keep_lineage else []
    return rows.select(*lineage, *out)


def period_flags(silver: DataFrame) -> DataFrame:
    """Each enriched row's membership of the 30 to 365-day lookbacks (strictly after the cutoff)."""
    rows = enriched_rows(typed_transactions(silver))
    return rows.select(
        "email", "request_id", "login_id", day_start("day").alias("date"),
        *[(F.col("day") > F.date_sub("anchor_day", n)).alias(f"is_{n}d_period") for n in LOOKBACK_DAYS],
    )


__all__ = [
    "anchor_dates", "cutoff_columns", "enriched_rows", "enriched_transactions", "login_anchor_days",
    "period_flags", "quarantined_rows", "typed_transactions", "with_anchor_columns",
]
