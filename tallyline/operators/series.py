"""Daily series: date spine, pooled daily balances, forward fill and revenue by day and week numbers.

The raw transactions are reduced once to one row per application, login and
day (:func:`login_days`), with exact cent sums. Everything after that works on
those small tables, so an application with millions of transactions still
yields at most one row per day. The per-day table is hash-partitioned by the
application key, and the windows that follow (day-of-year and week-number
totals, the forward fill) are clustered by keys that include it, so they reuse
that one partitioning instead of adding exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import day_start, iso_week_monday
from tallyline.functions.money import avg_cents, cents_to_double
from tallyline.operators.enrich import with_anchor_columns
from tallyline.config import stored, stored_lookup
from tallyline.schemas import APP_KEYS, DAILY_COLUMNS

SPINE_DAYS = 365


def login_days(typed: DataFrame) -> DataFrame:
    """One row per (email, request_id, login_id, day) of typed transactions.

    ``revenue_cents`` sums deposits of revenue rows and ``debit_cents``
    withdrawals of debit rows (NULL flags count as false); ``balance_sum`` and
    ``balance_n`` pool the non-NULL balances; ``has_revenue`` marks a day with a
    revenue row; ``last_row`` is the (batch_id, line_no, balance) of the day's
    latest landed row.
    """
    return typed.groupBy("email", "request_id", "login_id", "day").agg(
        F.coalesce(F.sum(F.when(F.col("is_revenue"), F.col("deposits_cents"))), F.lit(0)).alias("revenue_cents"),
        F.coalesce(F.sum(F.when(F.col("is_debit"), F.col("withdrawals_cents"))), F.lit(0)).alias("debit_cents"),
        F.sum("balance_cents").alias("balance_sum"),
        F.count("balance_cents").alias("balance_n"),
        F.bool_or(F.coalesce(F.col("is_revenue"), F.lit(False))).alias("has_revenue"),
        F.max(F.struct("batch_id", "line_no", F.col("balance_cents").alias("balance"))).alias("last_row"),
    )


def pooled_days(parts: DataFrame) -> DataFrame:
    """:func:`login_days` of several sets of transactions made into that of all of them."""
    return parts.groupBy("email", "request_id", "login_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("revenue_cents", "debit_cents", "balance_sum", "balance_n")],
        F.bool_or("has_revenue").alias("has_revenue"),
        F.max("last_row").alias("last_row"),
    )


def application_anchors(days_by_login: DataFrame, anchor_by: str = "login") -> DataFrame:
    """Each application's anchor day.

    ``anchor_by='login'``: the latest login anchor among the application's
    logins, where a login's anchor is its latest day over all its requests.
    ``anchor_by='request'``: the latest day of the application's own rows.
    """
    if anchor_by == "request":
        return days_by_login.groupBy(*APP_KEYS).agg(F.max("day").alias("anchor_day"))
    if anchor_by != "login":
        raise ValueError(f"anchor_by must be 'login' or 'request', not {anchor_by!r}")
    return anchors_of_rows(rows_with_login_anchor(days_by_login))


def rows_with_login_anchor(days_by_login: DataFrame) -> DataFrame:
    """The per-login-day rows, each with its login's anchor day (a login without a name has none)."""
    return days_by_login.join(stored_lookup(login_anchors_from_days(days_by_login), "login-anchors"), "login_id")


def anchors_of_rows(rows: DataFrame) -> DataFrame:
    """Each application's anchor: the latest anchor day among its rows."""
    return rows.groupBy(*APP_KEYS).agg(F.max("anchor_day").alias("anchor_day"))


def application_days(days_by_login: DataFrame) -> DataFrame:
    """One row per (email, request_id, day), pooling logins and accounts, partitioned by application."""
    pooled = days_by_login.groupBy(*APP_KEYS, "day").agg(
        F.sum("revenue_cents").alias("revenue_cents"),
        F.sum("debit_cents").alias("debit_cents"),
        F.sum("balance_sum").alias("balance_sum"),
        F.sum("balance_n").alias("balance_n"),
        F.bool_or("has_revenue").alias("has_revenue"),
    )
    return pooled.repartition(*APP_KEYS)


def date_spine(anchors: DataFrame, days: int = SPINE_DAYS, bounds: tuple | None = None) -> DataFrame:
    """One row per application and day d with ``anchor - days < d <= anchor``.

    ``bounds=(start, end)`` keeps only days inside an inclusive calendar range.
    """
    spine = anchors.select(
        *APP_KEYS, "anchor_day",
        F.explode(F.sequence(F.date_sub("anchor_day", days - 1), F.col("anchor_day"))).alias("date"),
    )
    if bounds is not None:
        start, end = bounds
        spine = spine.filter(F.col("date").between(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))))
    return spine


def revenue_totals(app_days: DataFrame, year_aware: bool = False) -> DataFrame:
    """Adds ``day_total`` and ``week_total`` (cents) to each application day.

    By default revenue is pooled by day-of-year number and by ISO week number
    across all years of history. ``year_aware=True`` uses the date itself and
    the Monday of its ISO week.
    """
    if year_aware:
        day_group, week_group = F.col("day"), iso_week_monday("day")
    else:
        day_group, week_group = F.dayofyear("day"), F.weekofyear("day")
    by_day = Window.partitionBy(*APP_KEYS, "day_group")
    by_week = Window.partitionBy(*APP_KEYS, "week_group")
    return (
        app_days.withColumns({"day_group": day_group, "week_group": week_group})
        .withColumn("day_total", F.sum("revenue_cents").over(by_day))
        .withColumn("week_total", F.sum("revenue_cents").over(by_week))
    )


def daily_frame(app_days: DataFrame, anchors: DataFrame, year_aware: bool = False,
                days: int = SPINE_DAYS, bounds: tuple | None = None) -> DataFrame:
    """The daily series with internal cent columns kept (``revised_cents``, ``daily_cents``, ``weekly_cents``)."""
    totals = revenue_totals(app_days, year_aware).select(
        *APP_KEYS, F.col("day").alias("date"), "balance_sum", "balance_n", "has_revenue", "day_total", "week_total",
    )
    spine = date_spine(anchors, days, bounds)
    joined = spine.join(totals, [*APP_KEYS, "date"], "left")
    fill = Window.partitionBy(*APP_KEYS).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mean_cents = avg_cents("balance_sum", "balance_n")
    return joined.select(
        *APP_KEYS, "date", "anchor_day",
        F.last(mean_cents, ignorenulls=True).over(fill).alias("revised_cents"),
        F.when(F.col("has_revenue"), F.col("day_total")).alias("daily_cents"),
        F.when(F.col("has_revenue"), F.col("week_total")).alias("weekly_cents"),
    )


def publish_daily(frame: DataFrame) -> DataFrame:
    """The 12 published daily-series columns from :func:`daily_frame`."""
    out = with_anchor_columns(frame).select(
        *APP_KEYS, "date",
        cents_to_double("revised_cents").alias("revised_average_balance"),
        cents_to_double("daily_cents").alias("daily_revenue"),
        cents_to_double("weekly_cents").alias("weekly_revenue"),
        *DAILY_COLUMNS[6:],
    )
    return out.select(*DAILY_COLUMNS)


def login_anchors_from_days(days_by_login: DataFrame) -> DataFrame:
    """Each login's anchor day (its latest day over all requests), from the reduced per-day table."""
    return days_by_login.groupBy("login_id").agg(F.max("day").alias("anchor_day"))


class SeriesInputs:
    """The reduced tables shared by the daily series and the credit metrics.

    The transactions are reduced once to one row per application, login and
    day. With ``materialize=True`` that table is written to the
    session's shared checkpoint folder, so every later branch (anchors,
    spine, periods, balances) reads it instead of recomputing the reduction
    from the raw rows, and a lost executor never has to replay it.
    ``by_login`` may also be given directly, for instance read from the lake.
    """

    def __init__(self, typed: DataFrame | None, anchor_by: str = "login", materialize: bool = False,
                 by_login: DataFrame | None = None):
        self.typed = typed
        self.anchor_by = anchor_by
        if by_login is None:
            by_login = login_days(typed)
            if materialize:
                by_login = stored(by_login, "login-days")
        if anchor_by not in ("login", "request"):
            raise ValueError(f"anchor_by must be 'login' or 'request', not {anchor_by!r}")
        self.by_login = by_login
        self.app_days = application_days(self.by_login)
        if anchor_by == "request":
            self.anchors = application_anchors(self.by_login, "request")
            self.row_days = self.by_login.join(self.anchors, APP_KEYS)
        else:
            # The application anchors come from the same login-anchored rows
            # the period sums read, so the login anchors are computed once.
            self.row_days = rows_with_login_anchor(self.by_login)
            self.anchors = anchors_of_rows(self.row_days)

    def daily(self, year_aware: bool = False, bounds: tuple | None = None) -> DataFrame:
        return daily_frame(self.app_days, self.anchors, year_aware=year_aware, bounds=bounds)

    def row_anchor_days(self) -> DataFrame:
        """The per-login-day table with each row's own anchor day (login's, or the application's)."""
        return self.row_days


def daily_series(typed: DataFrame, year_aware: bool = False, bounds: tuple | None = None,
                 anchor_by: str = "login", materialize: bool = True) -> DataFrame:
    """Each application's gap-free 365-day series (12 columns)."""
    return publish_daily(SeriesInputs(typed, anchor_by, materialize).daily(year_aware, bounds))


def spine_of(typed: DataFrame, bounds: tuple | None = None) -> DataFrame:
    """The published date spine: email, request_id, date."""
    inputs = SeriesInputs(typed, materialize=True)
    return date_spine(inputs.anchors, bounds=bounds).select(*APP_KEYS, "date")


def pad_days(typed: DataFrame) -> DataFrame:
    """Spine days left-joined to that day's transactions (their balance), keeping empty days."""
    spine = spine_of(typed)
    rows = typed.select(*APP_KEYS, F.col("day").alias("date"), cents_to_double("balance_cents").alias("balance"))
    return spine.join(rows, [*APP_KEYS, "date"], "left").select(*APP_KEYS, "date", "balance")


def daily_mean_balance(typed: DataFrame) -> DataFrame:
    """Mean of the non-NULL balances per application and day, over all accounts and logins."""
    return (
        application_days(login_days(typed))
        .select(
            *APP_KEYS, F.col("day").alias("date"),
            (F.col("balance_sum").cast("double") / (F.col("balance_n") * F.lit(100)).cast("double"))
            .alias("average_balance"),
        )
    )


def daily_flows(typed: DataFrame) -> DataFrame:
    """Revenue deposits and debit withdrawals summed per application and day."""
    return application_days(login_days(typed)).select(
        *APP_KEYS, F.col("day").alias("date"),
        cents_to_double("revenue_cents").alias("daily_revenue"),
        cents_to_double("debit_cents").alias("daily_debits"),
    )


def forward_fill_balance(typed: DataFrame) -> DataFrame:
    frame = SeriesInputs(typed, materialize=True).daily()
    return frame.select(*APP_KEYS, "date", cents_to_double("revised_cents").alias("revised_average_balance"))


def day_of_year_revenue(typed: DataFrame, year_aware: bool = False) -> DataFrame:
    frame = SeriesInputs(typed, materialize=True).daily(year_aware)
    return frame.filter(F.col("daily_cents").isNotNull()).select(
        *APP_KEYS, "date", cents_to_double("daily_cents").alias("daily_revenue")
    )


def week_number_revenue(typed: DataFrame, year_aware: bool = False) -> DataFrame:
    frame = SeriesInputs(typed, materialize=True).daily(year_aware)
    return frame.filter(F.col("weekly_cents").isNotNull()).select(
        *APP_KEYS, "date", cents_to_double("weekly_cents").alias("weekly_revenue")
    )


def spread_anchors(typed: DataFrame) -> DataFrame:
    inputs = SeriesInputs(typed, materialize=True)
    spine = date_spine(inputs.anchors)
    return with_anchor_columns(spine).select(*APP_KEYS, "date", *DAILY_COLUMNS[6:])


def balance_series(daily: DataFrame) -> DataFrame:
    """Each request's (date, filled balance) series for charting, sorted by request then date."""
    return daily.select("request_id", "email", "date", "revised_average_balance").orderBy("request_id", "date", "email")


def newest_first(daily: DataFrame) -> DataFrame:
    """The daily series ordered newest day first, then by application."""
    return daily.orderBy(F.col("date").desc(), "email", "request_id")


def calendar_days(start: str = "2023-01-01", end: str = "2025-12-31") -> DataFrame:
    """A date dimension from ``start`` to ``end`` inclusive (needs an active session)."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date_day")
    )
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.weekofyear("date_day").alias("week_of_year"),
        F.dayofyear("date_day").alias("day_of_year"),
        day_start("date_day").alias("date_timestamp"),
    )
