"""Ready-to-run queries over a folder of landed input tables.

Each function takes a session and the folder holding the landed Parquet
tables (``bronze_transactions``, ``bank_accounts``, ``statement_files``,
``statement_responses``, ``application_status``, ``decision_responses``,
``score_bands``, ``tier_terms``) and returns a DataFrame. Queries whose job
writes tables run it in a fresh lake under the session's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.config import stored, work_folder
from tallyline.operators import enrich, metrics, series
from tallyline.operators.cleaning import fill_nulls
from tallyline.plans.jobs import Lake, analyze_statements, refine
from tallyline.schemas import BRONZE_COLUMNS
from tallyline.sources.tables import read_input


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "bronze_transactions")


def fresh_lake(spark: SparkSession, purpose: str) -> Lake:
    return Lake(work_folder(spark, purpose))


def refined_lake(spark: SparkSession, folder: str, purpose: str = "refine") -> Lake:
    """A new lake after one merge-mode refine of the folder's bronze, seeded with its ledger."""
    lake = fresh_lake(spark, purpose)
    refine(bronze(spark, folder), lake, "merge", ledger_seed=read_input(spark, folder, "application_status"))
    return lake


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as the merge-mode refine produces it, computed without writing.

    Equal to the refined table: the earliest batch holding each merge key
    contributes all its rows with that key.
    """
    from tallyline.schemas import MERGE_KEYS
    from tallyline.sources.lake import first_batch_rows

    return first_batch_rows(fill_nulls(bronze(spark, folder)), MERGE_KEYS, "batch_id", null_as_empty=False)


def typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.typed_transactions(silver_rows(spark, folder))


# ---- refine and lake jobs -------------------------------------------------


def refine_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after merging bronze batch by batch (insert-only on the merge key)."""
    lake = refined_lake(spark, folder)
    return lake.read(spark, "silver").select(*BRONZE_COLUMNS)


def refine_statements_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rebuilt from all of bronze, nothing deduplicated."""
    lake = fresh_lake(spark, "refine-overwrite")
    refine(bronze(spark, folder), lake, "overwrite")
    return lake.read(spark, "silver").select(*BRONZE_COLUMNS)


def analyze_statements_query(spark: SparkSession, folder: str) -> DataFrame:
    """Credit metrics after refining bronze and writing the enriched, daily and metrics tables."""
    lake = fresh_lake(spark, "analyze")
    result = analyze_statements(bronze(spark, folder), lake, ledger_seed=read_input(spark, folder, "application_status"))
    return result.metrics


# ---- enrichment ------------------------------------------------------------


def enriched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enriched_transactions(silver_rows(spark, folder))


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.quarantined_rows(silver_rows(spark, folder))


def period_flags(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.period_flags(silver_rows(spark, folder))


def anchor_dates(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.anchor_dates(typed_rows(spark, folder))


# ---- daily series ----------------------------------------------------------


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    return series.spine_of(typed_rows(spark, folder))


def pad_days(spark: SparkSession, folder: str) -> DataFrame:
    return series.pad_days(typed_rows(spark, folder))


def daily_mean_balance(spark: SparkSession, folder: str) -> DataFrame:
    return series.daily_mean_balance(typed_rows(spark, folder))


def daily_flows(spark: SparkSession, folder: str) -> DataFrame:
    return series.daily_flows(typed_rows(spark, folder))


def forward_fill_balance(spark: SparkSession, folder: str) -> DataFrame:
    return series.forward_fill_balance(typed_rows(spark, folder))


def day_of_year_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return series.day_of_year_revenue(typed_rows(spark, folder))


def week_number_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return series.week_number_revenue(typed_rows(spark, folder))


def spread_anchors(spark: SparkSession, folder: str) -> DataFrame:
    return series.spread_anchors(typed_rows(spark, folder))


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.daily_series(typed_rows(spark, folder))


def daily_series_year_aware(spark: SparkSession, folder: str) -> DataFrame:
    return series.daily_series(typed_rows(spark, folder), year_aware=True)


def balance_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.balance_series(daily_series(spark, folder))


def newest_first(spark: SparkSession, folder: str) -> DataFrame:
    return series.newest_first(daily_series(spark, folder))


# ---- credit metrics --------------------------------------------------------


def credit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.credit_metrics(typed_rows(spark, folder))


def credit_metrics_year_aware(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.credit_metrics(typed_rows(spark, folder), year_aware=True)


def credit_metrics_request_anchor(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.credit_metrics(typed_rows(spark, folder), anchor_by="request")


def revenue_debit_periods(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.revenue_debit_periods(typed_rows(spark, folder))


def latest_balance(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.latest_balance(typed_rows(spark, folder))


def average_daily_revenue_expense(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.average_daily_revenue_expense(typed_rows(spark, folder))


def estimated_and_smart_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.estimated_and_smart_revenue(typed_rows(spark, folder))


def average_daily_balance_180d(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.average_daily_balance_180d(typed_rows(spark, folder))


def average_weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.average_weekly_revenue(typed_rows(spark, folder))




def credit_metrics_written(spark: SparkSession, folder: str) -> DataFrame:
    """Credit metrics written by the analysis job (refine, then enriched, daily and metrics tables)."""
    return analyze_statements_query(spark, folder)


# ---- sources ---------------------------------------------------------------

def accounts(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.sources.registry import read_accounts

    return read_accounts(read_input(spark, folder, "bank_accounts"))


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened account registry, one row per entry."""
    return accounts(spark, folder)


def usable_accounts(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.sources.registry import usable_accounts as usable

    return usable(accounts(spark, folder))


def statement_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "statement_files")


def statement_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "statement_responses")


def flatten_statement_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions of all accepted responses; how many were rejected, and why, is written beside them."""
    from tallyline.sources.lake import overwrite_table
    from tallyline.sources.responses import flatten_statement_responses as flatten

    lake = fresh_lake(spark, "flattened-responses")
    overwrite_table(statement_reject_counts(spark, folder), lake.path("response_counts"))
    return flatten(statement_responses(spark, folder))


def statement_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.sources.responses import statement_reject_counts as counts

    return counts(statement_responses(spark, folder))


def ingest_statement_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after landing every usable account's fetched statements."""
    from tallyline.plans.jobs import ingest_responses

    lake = fresh_lake(spark, "ingest")
    ingest_responses(accounts(spark, folder), statement_responses(spark, folder), lake)
    return lake.read(spark, "bronze")


# ---- accounts ----------------------------------------------------------------


# ---- cleaning, silver and data tests --------------------------------------------

def fill_nulls_query(spark: SparkSession, folder: str) -> DataFrame:
    return fill_nulls(bronze(spark, folder))


def require_input(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.operators.cleaning import input_check

    return input_check(bronze(spark, folder))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows without a request id; how many there are, and whether that passes, is written as a table of data tests."""
    from tallyline.operators.quality import data_test_summary, not_null_violations as violations
    from tallyline.sources.lake import overwrite_table

    found = stored(violations(silver_rows(spark, folder)).select(*BRONZE_COLUMNS), "not-null-violations")
    report = spark.createDataFrame([data_test_summary(found, "request_id is not null")], "test string, failures bigint, status string")
    overwrite_table(report, fresh_lake(spark, "data-tests").path("data_tests"))
    return found


def applications(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.operators.cleaning import applications as apps

    return apps(silver_rows(spark, folder))


def applications_lowercase_email(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.operators.cleaning import applications_lowercase_email as apps

    return apps(silver_rows(spark, folder))


def dedupe_across_accounts(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.operators.cleaning import dedupe_across_accounts as dedupe

    return dedupe(bronze(spark, folder)).select(*BRONZE_COLUMNS)


def register_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The status ledger after registering silver's applications as PENDING."""
    lake = refined_lake(spark, folder, "register")
    return lake.read(spark, "application_status").select("email", "request_id", "status", "updated_at")


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.operators.quality import profile_table as profile

    return profile(bronze(spark, folder))


def reconcile_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Silver and ledger before and after a second refine of unchanged bronze."""
    from tallyline.plans.jobs import reconcile_refine

    return reconcile_refine(bronze(spark, folder), fresh_lake(spark, "reconcile"),
                            ledger_seed=read_input(spark, folder, "application_status"))


def quarantined_rows_written(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table written for silver rows without an ISO-day date."""
    from tallyline.plans.jobs import write_quarantine

    lake = refined_lake(spark, folder, "quarantine")
    return write_quarantine(lake, spark)


def daily_series_written(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table written by the analysis job."""
    lake = fresh_lake(spark, "daily")
    result = analyze_statements(bronze(spark, folder), lake, ledger_seed=read_input(spark, folder, "application_status"))
    return result.daily


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n credit-metrics rows with the highest total revenue (ties by email, request_id)."""
    from pyspark.sql import functions as F

    from tallyline.operators.quality import preview_rows as preview

    return preview(credit_metrics(spark, folder), [F.col("revenue_total").desc(), "email", "request_id"], n)


# Example analyst query over the materialised models: applications and transactions per request status.
STATUS_SUMMARY_SQL = """
SELECT request_status,
       COUNT(DISTINCT email, request_id) AS applications,
       COUNT(*) AS transactions
FROM int_transactions_enriched
GROUP BY request_status
ORDER BY request_status
"""


def ad_hoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Materialises the models, registers them and runs a read-only summary query."""
    from tallyline.operators.quality import list_tables, run_query
    from tallyline.plans.jobs import materialize_models as materialize, register_models

    lake = refined_lake(spark, folder, "models")
    materialize(lake, spark)
    register_models(lake, spark)
    list_tables(spark)
    return run_query(spark, STATUS_SUMMARY_SQL)


def materialize_models(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.plans.jobs import materialize_models as materialize

    return materialize(refined_lake(spark, folder, "models"), spark)


# ---- decisions ---------------------------------------------------------------

def policy(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, folder, "score_bands"), read_input(spark, folder, "tier_terms")


def scored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Credit metrics checkpointed once (one row per application), for the scoring stages that read them twice."""
    from tallyline.config import checkpoint_root

    checkpoint_root(spark)
    return credit_metrics(spark, folder).checkpoint()


def risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.operators.decision import risk_factors as factors

    return factors(credit_metrics(spark, folder))


def _scores(metrics_df: DataFrame, bands: DataFrame) -> DataFrame:
    from tallyline.operators.decision import risk_factors as factors, score_factors as score

    return score(factors(metrics_df), bands)


def score_factors(spark: SparkSession, folder: str) -> DataFrame:
    bands, _ = policy(spark, folder)
    return _scores(credit_metrics(spark, folder), bands)


def assign_tier(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.operators.decision import assign_tier as tier

    bands, tiers = policy(spark, folder)
    return tier(_scores(credit_metrics(spark, folder), bands), tiers)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.operators.decision import assign_line as line, assign_tier as tier

    bands, tiers = policy(spark, folder)
    scored = scored_metrics(spark, folder)
    return line(tier(_scores(scored, bands), tiers), scored, tiers).drop("average_risk_score")


def assign_line(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder).drop("approval_step")


def approval_amounts(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.operators.decision import approval_amounts as approvals

    return approvals(_lines(spark, folder))


def score_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Risk tier, credit limit and approval per application, written as a decisions table."""
    from tallyline.operators.decision import score_applications as score
    from tallyline.sources.lake import overwrite_table

    bands, tiers = policy(spark, folder)
    lake = fresh_lake(spark, "scores")
    overwrite_table(score(credit_metrics(spark, folder), bands, tiers), lake.path("decisions"))
    return lake.read(spark, "decisions")


def cash_advance_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Card and capital offers for every scored application, from the tier terms."""
    from tallyline.operators import decision as d

    bands, tiers = policy(spark, folder)
    scored = scored_metrics(spark, folder)
    lines = d.assign_line(d.assign_tier(d.score_factors(d.risk_factors(scored), bands), tiers), scored, tiers)
    return d.cash_advance_offers(lines, scored, tiers)


def decision_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One request document per metrics row, also written as JSON lines for an outside scorer."""
    from tallyline.operators.decision import decision_requests as requests

    docs = stored(requests(credit_metrics(spark, folder)), "decision-documents")
    lake = fresh_lake(spark, "decision-requests")
    docs.select("request_json").write.mode("overwrite").text(lake.path("requests"))
    return docs


def dispatch_pending_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after one request was sent for each pending application with metrics."""
    from tallyline.plans.dispatch import dispatch_pending

    lake = refined_lake(spark, folder, "dispatch")
    return dispatch_pending(metrics.credit_metrics(enrich.typed_transactions(lake.read(spark, "silver"))), lake)


def decision_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "decision_responses")


def flatten_decisions(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.operators.decision import DECISION_COLUMNS, flatten_decisions as flatten

    return flatten(decision_responses(spark, folder)).select("entity_id", "http_status", "has_data", *DECISION_COLUMNS)


def combine_results(spark: SparkSession, folder: str) -> DataFrame:
    from tallyline.operators.decision import combine_results as combine, flatten_decisions as flatten

    return combine(credit_metrics(spark, folder), flatten(decision_responses(spark, folder)))


def advance_status(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger moved on by final decisions, written as a new snapshot."""
    from tallyline.operators.decision import advance_status as advance, flatten_decisions as flatten
    from tallyline.sources.lake import overwrite_table

    ledger = read_input(spark, folder, "application_status")
    lake = fresh_lake(spark, "ledger-snapshot")
    overwrite_table(advance(ledger, flatten(decision_responses(spark, folder))), lake.path("application_status"))
    return lake.read(spark, "application_status")


def decision_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Final decisions beside the metrics; writes results, their CSV export and a new ledger snapshot."""
    from tallyline.plans.jobs import intake_decisions

    lake = fresh_lake(spark, "decision-intake")
    return intake_decisions(credit_metrics(spark, folder), decision_responses(spark, folder),
                            read_input(spark, folder, "application_status"), lake)


def decision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readable fields of every final decision, with the policy's score for each risk factor."""
    from tallyline.operators.decision import decision_report as report, flatten_decisions as flatten

    return report(flatten(decision_responses(spark, folder)), policy(spark, folder)[0])


def policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's policy tables compared with the decisions received."""
    from tallyline.operators.decision import flatten_decisions as flatten, policy_backtest as backtest

    return backtest(score_applications(spark, folder), flatten(decision_responses(spark, folder)))


def connected_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Applications that belong to one borrower, with the credit limits that it would get in all."""
    from tallyline.operators.borrowers import connected_borrowers as connected
    from tallyline.operators.decision import score_applications as score
    from tallyline.sources.registry import read_accounts as registry

    typed = enrich.typed_transactions(refined_lake(spark, folder, "borrowers").read(spark, "silver"))
    scored = stored(score(metrics.credit_metrics(typed), *policy(spark, folder)), "scored")
    return connected(scored, typed, registry(read_input(spark, folder, "bank_accounts")))


def application_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """How far each application got, from its request to a decision, and how long that took."""
    from tallyline.operators.timeline import application_timeline as timeline

    return timeline(bronze(spark, folder), read_input(spark, folder, "application_status"), decision_responses(spark, folder))


# ---- landing ------------------------------------------------------------------

def landing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows each landing batch brought, and how many of them were new or are unusable."""
    from tallyline.operators.quality import landing_quality

    return landing_quality(bronze(spark, folder), silver_rows(spark, folder))


def metrics_changes(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame:
    """Every credit metric that a landing batch changed, by default the newest."""
    from tallyline.schemas import MERGE_KEYS
    from tallyline.sources.lake import first_batch_rows

    rows = bronze(spark, folder)
    if batch is None:
        batch = rows.agg({"batch_id": "max"}).first()[0]

    def state(landed: DataFrame) -> DataFrame:
        return metrics.credit_metrics(enrich.typed_transactions(first_batch_rows(fill_nulls(landed), MERGE_KEYS, "batch_id", null_as_empty=False)))

    return metrics.changed_metrics(state(rows.where(f"batch_id < {batch}")), state(rows.where(f"batch_id <= {batch}")))


def statement_balance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Statement files whose balances do not follow from their transactions."""
    from tallyline.operators.balance_audit import audit_balances

    return audit_balances(read_input(spark, folder, "statement_files"))
