"""Composed jobs: refine bronze into silver and the ledger, analyse silver into the models.

Each job writes whole tables with Spark writers and reads them back before the
next stage, which cuts the lineage: a lost executor re-runs only the tasks of
the stage it was in, and the next stage never recomputes the previous one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.cleaning import applications, fill_nulls, normalize_columns, require_input
from tallyline.operators.enrich import enriched_transactions, quarantined_rows, typed_transactions
from tallyline.operators.metrics import balance_and_weekly_cents, metrics_from_parts, revenue_debit_periods_cents
from tallyline.operators.series import SeriesInputs, calendar_days, publish_daily
from tallyline.schemas import APP_KEYS, ENRICHED_COLUMNS, MERGE_KEYS
from tallyline.sources.lake import merge_new_rows, new_rows, overwrite_table, read_table, table_exists


@dataclass(frozen=True)
class Lake:
    """Table locations under one lake root folder.

    With ``silver_parts`` silver is laid out in so many parts by email, so that
    merging a small batch reads only the parts of its customers.
    """

    root: str
    fmt: str = "parquet"
    silver_parts: int = 0

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def ledger(self) -> str:
        return self.path("application_status")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.path(name), self.fmt)


def pending_rows(apps: DataFrame) -> DataFrame:
    """Ledger rows with status PENDING, stamped with the run time."""
    return apps.select(*APP_KEYS, F.lit("PENDING").alias("status"), F.localtimestamp().alias("updated_at"))


def register_applications(silver: DataFrame, ledger_path: str, mode: str = "merge",
                          seed: DataFrame | None = None, fmt: str = "parquet", few: bool = False) -> None:
    """Adds every application of silver to the ledger as PENDING.

    ``mode='merge'`` keeps statuses already recorded (an insert-only merge on
    the exact application key); ``mode='overwrite'`` resets the ledger to one
    PENDING row per application. ``seed`` starts an absent ledger from an
    earlier run's rows. ``few`` says that silver is a small batch (see
    :func:`merge_new_rows`).
    """
    spark = silver.sparkSession
    apps = applications(silver)
    if mode == "overwrite":
        overwrite_table(pending_rows(apps), ledger_path, fmt)
        return
    if mode != "merge":
        raise ValueError(f"mode must be 'merge' or 'overwrite', not {mode!r}")
    if seed is not None and not table_exists(spark, ledger_path):
        recorded = seed.select(*APP_KEYS, "status", F.col("updated_at").cast("timestamp_ntz"))
        recorded.unionByName(new_rows(pending_rows(apps), recorded, APP_KEYS, null_as_empty=False)).write.format(fmt).save(ledger_path)
        return
    merge_new_rows(pending_rows(apps), ledger_path, APP_KEYS, null_as_empty=False, fmt=fmt, few=few)


def refine(bronze: DataFrame, lake: Lake, mode: str = "merge", ledger_seed: DataFrame | None = None) -> None:
    """Bronze to silver and the status ledger.

    Fails before writing anything when bronze is empty or lacks ``email`` or
    ``request_id``. NULLs are filled first. ``merge`` inserts rows whose merge
    key (email, request_id, date, description) is not yet stored, taking the
    earliest batch holding each key, and registers new applications;
    ``overwrite`` replaces silver with all of bronze and resets the ledger.
    """
    spark = bronze.sparkSession
    bronze = normalize_columns(bronze)
    require_input(bronze)
    filled = fill_nulls(bronze)
    if mode == "overwrite":
        overwrite_table(filled, lake.silver, lake.fmt)
    elif mode == "merge":
        order = "batch_id" if "batch_id" in filled.columns else None
        merge_new_rows(filled, lake.silver, MERGE_KEYS, order_by=order, null_as_empty=False, fmt=lake.fmt, parts=lake.silver_parts)
    else:
        raise ValueError(f"mode must be 'merge' or 'overwrite', not {mode!r}")
    silver = read_table(spark, lake.silver, lake.fmt)
    register_applications(silver, lake.ledger, mode, seed=ledger_seed, fmt=lake.fmt)


@dataclass
class AnalysisResult:
    enriched: DataFrame
    daily: DataFrame
    metrics: DataFrame
    quarantine: DataFrame


def analyze(lake: Lake, spark: SparkSession, year_aware: bool = False, anchor_by: str = "login",
            bounds: tuple | None = None, table_names: dict[str, str] | None = None) -> AnalysisResult:
    """Silver to the enriched, quarantine, daily and credit-metrics tables, each replaced.

    Silver is reduced once to one row per application, login and day, which is
    written first; the login anchors, the enriched rows' anchor columns, the
    daily series and the metrics all start from that table. The daily table is
    written and read back for the metrics, so the series is computed once.
    ``table_names`` maps ``enriched_transactions``, ``daily_series`` or
    ``credit_metrics`` to another table name under the lake, so each is
    written once where it is wanted.
    """
    names = {"enriched_transactions": "enriched_transactions", "daily_series": "daily_series",
             "credit_metrics": "credit_metrics", **(table_names or {})}
    from tallyline.operators.enrich import with_anchor_columns
    from tallyline.operators.series import login_anchors_from_days, login_days

    silver = read_table(spark, lake.silver, lake.fmt)
    typed = typed_transactions(silver)
    overwrite_table(login_days(typed), lake.path("_login_days"), lake.fmt)
    by_login = lake.read(spark, "_login_days")

    overwrite_table(quarantined_rows(silver), lake.path("quarantined_rows"), lake.fmt)
    anchors = login_anchors_from_days(by_login)
    enriched = enriched_transactions(silver, keep_lineage=True, login_anchors=anchors)
    overwrite_table(enriched, lake.path(names["enriched_transactions"]), lake.fmt)

    inputs = SeriesInputs(None, anchor_by, by_login=by_login)
    overwrite_table(inputs.daily(year_aware, bounds), lake.path("_daily_frame"), lake.fmt)
    frame = lake.read(spark, "_daily_frame")
    overwrite_table(publish_daily(frame), lake.path(names["daily_series"]), lake.fmt)
    metrics = metrics_from_parts(revenue_debit_periods_cents(inputs), balance_and_weekly_cents(frame, year_aware))
    overwrite_table(metrics, lake.path(names["credit_metrics"]), lake.fmt)
    return AnalysisResult(
        enriched=lake.read(spark, names["enriched_transactions"]).select(*ENRICHED_COLUMNS),
        daily=lake.read(spark, names["daily_series"]),
        metrics=lake.read(spark, names["credit_metrics"]),
        quarantine=lake.read(spark, "quarantined_rows"),
    )


def analyze_statements(bronze: DataFrame, lake: Lake, ledger_seed: DataFrame | None = None, **options) -> AnalysisResult:
    """Landed statements to both fact tables: refine (merge), then analyse."""
    refine(bronze, lake, "merge", ledger_seed)
    return analyze(lake, bronze.sparkSession, **options)


# Model names of the materialised analysis tables.
MODEL_NAMES = [
    "stg_transactions",
    "int_transactions_enriched",
    "dim_calendar",
    "fct_daily_transactions_by_customer",
    "fct_credit_metrics_by_customer",
]


def materialize_models(lake: Lake, spark: SparkSession) -> DataFrame:
    """Rebuilds the five analysis models as tables under ``<lake>/models`` and reports their row counts.

    The enriched, daily and metrics models are written by the analysis itself
    under their model names (no second copy); staging is silver rewritten and
    the calendar is generated.
    """
    written = {
        "enriched_transactions": "models/int_transactions_enriched",
        "daily_series": "models/fct_daily_transactions_by_customer",
        "credit_metrics": "models/fct_credit_metrics_by_customer",
    }
    analyze(lake, spark, table_names=written)
    others = {
        "stg_transactions": read_table(spark, lake.silver, lake.fmt),
        "dim_calendar": calendar_days(),
    }
    for name, df in others.items():
        overwrite_table(df, lake.path(f"models/{name}"), lake.fmt)
    counts = [(name, read_table(spark, lake.path(f"models/{name}"), lake.fmt).count()) for name in MODEL_NAMES]
    return spark.createDataFrame(counts, "model string, row_count bigint")


def register_models(lake: Lake, spark: SparkSession) -> list[str]:
    """Registers the materialised models as temporary views; returns their names."""
    for name in MODEL_NAMES:
        read_table(spark, lake.path(f"models/{name}"), lake.fmt).createOrReplaceTempView(name)
    return list(MODEL_NAMES)


def ingest_responses(accounts: DataFrame, responses: DataFrame, lake: Lake) -> dict[str, int]:
    """Lands the transactions of every usable account's accepted responses in bronze.

    Failed (non-200), unreadable (invalid JSON) and unmapped (account not
    usable) responses are skipped and counted; an empty batch writes nothing.
    Returns the skipped counts per reason and whether rows were appended.
    """
    from tallyline.sources.lake import append_rows
    from tallyline.sources.registry import usable_accounts
    from tallyline.sources.responses import landed_transaction_rows, response_transactions, unknown_transaction_keys

    rows, skipped = response_transactions(responses, usable_accounts(accounts))
    landed = landed_transaction_rows(rows, unknown_transaction_keys(rows))
    counts = {r["reason"]: r["responses"] for r in skipped.collect()}
    counts["appended"] = int(append_rows(landed, lake.bronze, lake.fmt))
    return counts


def reconcile_refine(bronze: DataFrame, lake: Lake, ledger_seed: DataFrame | None = None) -> DataFrame:
    """Refines twice on the same bronze and compares silver and the ledger before and after."""
    from tallyline.operators.quality import reconcile

    spark = bronze.sparkSession
    refine(bronze, lake, "merge", ledger_seed)
    overwrite_table(lake.read(spark, "silver"), lake.path("snapshot/silver"), lake.fmt)
    overwrite_table(lake.read(spark, "application_status"), lake.path("snapshot/ledger"), lake.fmt)
    refine(bronze, lake, "merge", ledger_seed)
    before = {"silver": lake.read(spark, "snapshot/silver"), "ledger": lake.read(spark, "snapshot/ledger")}
    after = {"silver": lake.read(spark, "silver"), "ledger": lake.read(spark, "application_status")}
    return reconcile(before, after)


def write_quarantine(lake: Lake, spark: SparkSession) -> DataFrame:
    """Writes silver rows without an ISO-day date to the quarantine table and reads it back."""
    silver = read_table(spark, lake.silver, lake.fmt)
    overwrite_table(quarantined_rows(silver), lake.path("quarantined_rows"), lake.fmt)
    return lake.read(spark, "quarantined_rows")


def intake_decisions(metrics: DataFrame, responses: DataFrame, ledger: DataFrame, lake: Lake) -> DataFrame:
    """Final decisions beside the metrics: writes the results table, one results CSV per email and
    an advanced ledger snapshot; returns the results read back."""
    from tallyline.operators.decision import advance_status, combine_results, flatten_decisions
    from tallyline.operators.exports import export_results

    spark = metrics.sparkSession
    overwrite_table(flatten_decisions(responses), lake.path("final_decisions"), lake.fmt)
    decisions = lake.read(spark, "final_decisions")
    overwrite_table(combine_results(metrics, decisions), lake.path("results"), lake.fmt)
    results = lake.read(spark, "results")
    export_results(results, lake.path("exports/results"))
    overwrite_table(advance_status(ledger, decisions), lake.path("ledger_snapshots/application_status"), lake.fmt)
    return results
