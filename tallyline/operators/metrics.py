"""Credit metrics: one row of 19 measures per application.

All measures come from two small tables: the per-login-day reduction of the
transactions (revenue and debit periods, first and last day, latest balance)
and the daily series (average daily balance over the last 180 spine days,
average week-number revenue). Both are grouped by the application key, so
the final joins are between tables of one row per application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import iso_week_monday
from tallyline.functions.money import avg_cents, cents_to_double
from tallyline.operators.series import SeriesInputs
from tallyline.schemas import APP_KEYS, METRICS_COLUMNS, ZERO_METRICS

# Estimated annual revenue is this multiple of total revenue, whatever the span of history.
ANNUAL_REVENUE_FACTOR = 2


def revenue_debit_periods_cents(inputs: SeriesInputs) -> DataFrame:
    """Per application: revenue and debit totals (all history, recent 91 days, prior 90 days) in cents,
    the first and last transaction day, and the latest row's balance."""
    rows = inputs.row_anchor_days()
    c90 = F.date_sub("anchor_day", 90)
    c180 = F.date_sub("anchor_day", 180)
    recent = F.col("day") >= c90
    prior = (F.col("day") >= c180) & (F.col("day") < c90)

    def total(measure: str, cond=None):
        value = F.col(measure) if cond is None else F.when(cond, F.col(measure))
        return F.coalesce(F.sum(value), F.lit(0))

    latest = F.max(F.struct("day", F.col("last_row.batch_id"), F.col("last_row.line_no"), F.col("last_row.balance").alias("balance")))
    return rows.groupBy(*APP_KEYS).agg(
        total("revenue_cents").alias("revenue_total_c"),
        total("revenue_cents", recent).alias("revenue_recent_90d_c"),
        total("revenue_cents", prior).alias("revenue_91_to_180d_c"),
        total("debit_cents").alias("debits_total_c"),
        total("debit_cents", recent).alias("debits_recent_90d_c"),
        total("debit_cents", prior).alias("debits_91_to_180d_c"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        latest.getField("balance").alias("latest_balance_c"),
    )


def balance_and_weekly_cents(daily_frame: DataFrame, year_aware: bool = False) -> DataFrame:
    """Per application: mean of the filled daily balance over days after anchor − 180, and the mean of
    the distinct (week, week total) pairs of days with revenue, both in cents rounded half away from zero.

    One pass over the daily frame: days are first grouped by application, week
    and week total (so each distinct pair is one group, carrying its partial
    balance sums), then by application. Both groupings are clustered by the
    application key the daily frame is already partitioned on, so the frame is
    built once and no further exchange is needed.
    """
    after_180 = F.col("date") > F.date_sub("anchor_day", 180)
    week = iso_week_monday("date") if year_aware else F.weekofyear("date")
    pairs = daily_frame.groupBy(*APP_KEYS, week.alias("week"), "weekly_cents").agg(
        F.sum(F.when(after_180, F.col("revised_cents"))).alias("adb_sum"),
        F.count(F.when(after_180, F.col("revised_cents"))).alias("adb_n"),
    )
    per_app = pairs.groupBy(*APP_KEYS).agg(
        F.sum("adb_sum").alias("adb_sum"),
        F.sum("adb_n").alias("adb_n"),
        F.sum("weekly_cents").alias("awr_sum"),
        F.count("weekly_cents").alias("awr_n"),
    )
    return per_app.select(
        *APP_KEYS,
        avg_cents("adb_sum", "adb_n").alias("adb_c"),
        avg_cents("awr_sum", "awr_n").alias("awr_c"),
    )


def metrics_from_parts(periods: DataFrame, balances: DataFrame) -> DataFrame:
    """Assembles the 21 published metric columns."""
    joined = periods.join(balances, APP_KEYS, "left")
    n_days = F.datediff("last_day", "first_day") + F.lit(1)
    estimated_c = F.col("revenue_total_c") * F.lit(ANNUAL_REVENUE_FACTOR)
    latest_c = F.col("latest_balance_c")
    cols = {
        "revenue_total_credit": cents_to_double("revenue_total_c"),
        "revenue_total": cents_to_double("revenue_total_c"),
        "revenue_recent_90d": cents_to_double("revenue_recent_90d_c"),
        "revenue_91_to_180d": cents_to_double("revenue_91_to_180d_c"),
        "debits_total": cents_to_double("debits_total_c"),
        "debits_recent_90d": cents_to_double("debits_recent_90d_c"),
        "debits_91_to_180d": cents_to_double("debits_91_to_180d_c"),
        "average_daily_balance_across_bank_accounts": cents_to_double("adb_c"),
        "most_recent_balance_across_bank_accounts": cents_to_double(latest_c),
        "estimated_annual_revenue": cents_to_double(estimated_c),
        "average_daily_balance": cents_to_double("adb_c"),
        "average_daily_revenue": cents_to_double(avg_cents("revenue_total_c", n_days)),
        "average_daily_expense": cents_to_double(avg_cents("debits_total_c", n_days)),
        # Not greatest(): a NULL latest balance must give NULL, not the estimate.
        "smart_revenue": cents_to_double(F.when(latest_c.isNull(), None).when(estimated_c > latest_c, estimated_c).otherwise(latest_c)),
        "average_weekly_revenue": cents_to_double("awr_c"),
    }
    cols |= {name: F.lit(0).cast("int") for name in ZERO_METRICS}
    return joined.select(*APP_KEYS, *[cols[c].alias(c) for c in METRICS_COLUMNS if c not in APP_KEYS]).select(*METRICS_COLUMNS)


def credit_metrics(typed: DataFrame, year_aware: bool = False, anchor_by: str = "login",
                   bounds: tuple | None = None, daily_frame: DataFrame | None = None,
                   materialize: bool = True) -> DataFrame:
    """The 21-column credit metrics for every application of the typed transactions.

    ``daily_frame`` may be passed when the daily series is already built (for
    instance read back from the lake) to avoid recomputing it. ``materialize``
    checkpoints the reduced per-day table (see :class:`SeriesInputs`).
    """
    inputs = SeriesInputs(typed, anchor_by, materialize)
    frame = daily_frame if daily_frame is not None else inputs.daily(year_aware, bounds)
    return metrics_from_parts(revenue_debit_periods_cents(inputs), balance_and_weekly_cents(frame, year_aware))


def metrics_of_days(by_login: DataFrame) -> DataFrame:
    """The credit metrics from transactions already reduced by ``login_days``."""
    inputs = SeriesInputs(None, by_login=by_login)
    return metrics_from_parts(revenue_debit_periods_cents(inputs), balance_and_weekly_cents(inputs.daily()))


def changed_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every metric that differs between two states of the credit metrics: email, request_id, metric, old_value, new_value, new_application.

    NULL equals NULL. An application without an old row is new; its old values
    are NULL, so only its metrics with a value are listed.
    """
    names = [c for c in METRICS_COLUMNS if c not in APP_KEYS]
    values = lambda state, alias: state.select(*APP_KEYS, F.struct(*[F.col(c).cast("double").alias(c) for c in names]).alias(alias))
    both = values(new, "new").join(values(old, "old"), APP_KEYS, "left")
    each = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in names])
    listed = both.select(*APP_KEYS, F.col("old").isNull().alias("new_application"), F.inline(F.filter(each, lambda m: ~m["old_value"].eqNullSafe(m["new_value"]))))
    return listed.select(*APP_KEYS, "metric", "old_value", "new_value", "new_application")


def revenue_debit_periods(typed: DataFrame) -> DataFrame:
    p = revenue_debit_periods_cents(SeriesInputs(typed, materialize=True))
    return p.select(
        *APP_KEYS,
        cents_to_double("revenue_total_c").alias("revenue_total_credit"),
        cents_to_double("revenue_total_c").alias("revenue_total"),
        cents_to_double("revenue_recent_90d_c").alias("revenue_recent_90d"),
        cents_to_double("revenue_91_to_180d_c").alias("revenue_91_to_180d"),
        cents_to_double("debits_total_c").alias("debits_total"),
        cents_to_double("debits_recent_90d_c").alias("debits_recent_90d"),
        cents_to_double("debits_91_to_180d_c").alias("debits_91_to_180d"),
    )


def latest_balance(typed: DataFrame) -> DataFrame:
    p = revenue_debit_periods_cents(SeriesInputs(typed, materialize=True))
    return p.select(*APP_KEYS, cents_to_double("latest_balance_c").alias("most_recent_balance_across_bank_accounts"))


def average_daily_revenue_expense(typed: DataFrame) -> DataFrame:
    p = revenue_debit_periods_cents(SeriesInputs(typed, materialize=True))
    n_days = F.datediff("last_day", "first_day") + F.lit(1)
    return p.select(
        *APP_KEYS,
        cents_to_double(avg_cents("revenue_total_c", n_days)).alias("average_daily_revenue"),
        cents_to_double(avg_cents("debits_total_c", n_days)).alias("average_daily_expense"),
    )


def estimated_and_smart_revenue(typed: DataFrame) -> DataFrame:
    m = credit_metrics(typed)
    return m.select(*APP_KEYS, "estimated_annual_revenue", "smart_revenue")


def average_daily_balance_180d(typed: DataFrame) -> DataFrame:
    b = balance_and_weekly_cents(SeriesInputs(typed, materialize=True).daily())
    return b.select(
        *APP_KEYS,
        cents_to_double("adb_c").alias("average_daily_balance"),
        cents_to_double("adb_c").alias("average_daily_balance_across_bank_accounts"),
    )


def average_weekly_revenue(typed: DataFrame, year_aware: bool = False) -> DataFrame:
    inputs = SeriesInputs(typed, materialize=True)
    b = balance_and_weekly_cents(inputs.daily(year_aware), year_aware)
    return b.select(*APP_KEYS, cents_to_double("awr_c").alias("average_weekly_revenue"))
