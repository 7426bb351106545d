"""Edge cases of the metrics and the daily series, each on a few made-up rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import bronze, numbered, txn
from tallyline.operators.enrich import typed_transactions
from tallyline.operators.metrics import credit_metrics
from tallyline.operators.series import daily_series


def metrics_of(spark, rows, **options):
    return {(r["email"], r["request_id"]): r for r in credit_metrics(typed_transactions(bronze(spark, numbered(rows))), **options).collect()}


def daily_of(spark, rows, **options):
    return daily_series(typed_transactions(bronze(spark, numbered(rows))), **options).collect()


def test_requests_sharing_a_login_share_the_later_anchor(spark):
    rows = [txn(request_id="R1", login_id="L", date="2024-01-01", deposits="10", description="a"),
            txn(request_id="R2", login_id="L", date="2024-03-01", deposits="10", description="b")]
    days = daily_of(spark, rows)
    anchors = {r["request_id"]: r["most_recent_statement_date"] for r in days}
    assert anchors == {"R1": dt.datetime(2024, 3, 1), "R2": dt.datetime(2024, 3, 1)}


def test_request_with_two_logins_has_365_distinct_days(spark):
    rows = [txn(login_id="L1", date="2024-01-01", balance="10", description="a"),
            txn(login_id="L2", date="2024-02-01", balance="20", description="b")]
    days = daily_of(spark, rows)
    assert len(days) == 365 and len({r["date"] for r in days}) == 365


def test_bounds_outside_history_give_no_days_but_totals(spark):
    rows = [txn(date="2001-05-01", deposits="100", balance="5", description="a")]
    assert daily_of(spark, rows, bounds=("2023-01-01", "2025-12-31")) == []
    (m,) = metrics_of(spark, rows, bounds=("2023-01-01", "2025-12-31")).values()
    assert m["revenue_total"] == 100.0
    assert m["average_daily_balance"] is None and m["average_weekly_revenue"] is None


def test_two_accounts_on_one_day_average(spark):
    rows = [txn(account_id="A1", date="2024-01-01", balance="100", description="a"),
            txn(account_id="A2", date="2024-01-01", balance="300", description="b")]
    last = [r for r in daily_of(spark, rows) if r["date"] == dt.date(2024, 1, 1)]
    assert last[0]["revised_average_balance"] == 200.0


def test_latest_balance_ties_and_blanks(spark):
    tie = [txn(date="2024-01-01", balance="100", description="a"), txn(date="2024-01-01", balance="300", description="b")]
    (m,) = metrics_of(spark, tie).values()
    assert m["most_recent_balance_across_bank_accounts"] == 300.0
    blank = [txn(date="2024-01-01", balance="100", deposits="5", description="a"),
             txn(date="2024-01-02", balance="", description="b")]
    (m,) = metrics_of(spark, blank).values()
    assert m["most_recent_balance_across_bank_accounts"] is None and m["smart_revenue"] is None


def test_no_deposits(spark):
    (m,) = metrics_of(spark, [txn(date="2024-01-01", withdrawals="5", balance="1", description="a")]).values()
    assert m["revenue_total"] == 0.0 and m["average_weekly_revenue"] is None


def test_equal_week_totals_count_once_per_week_number(spark):
    # Weeks 1, 2 and 3 of 2024 with totals 100, 100 and 400: the mean is 200, not 250.
    rows = [txn(date="2024-01-02", deposits="100", description="a"),
            txn(date="2024-01-09", deposits="100", description="b"),
            txn(date="2024-01-16", deposits="400", description="c")]
    (m,) = metrics_of(spark, rows).values()
    assert m["average_weekly_revenue"] == 200.0


def test_zero_deposit_text_and_commas(spark):
    rows = [txn(date="2024-01-01", deposits="0.00", withdrawals="5", description="a"),
            txn(date="2024-01-02", deposits="1,200.50", description="b")]
    (m,) = metrics_of(spark, rows).values()
    assert m["revenue_total"] == 1200.50
    assert m["debits_total"] == 5.0


def test_time_of_day_counts_on_its_day(spark):
    rows = [txn(date="2024-01-01 14:30:00", deposits="10", balance="7", description="a")]
    days = {r["date"]: r for r in daily_of(spark, rows)}
    assert days[dt.date(2024, 1, 1)]["daily_revenue"] == 10.0


def brute_force_anchors(rows, anchor_by):
    """Application anchors computed row by row in Python."""
    def day(r):
        return dt.date.fromisoformat(r["date"])

    apps = {(r["email"], r["request_id"]) for r in rows}
    if anchor_by == "request":
        return {a: max(day(r) for r in rows if (r["email"], r["request_id"]) == a) for a in apps}
    login_last = {}
    for r in rows:
        login_last[r["login_id"]] = max(login_last.get(r["login_id"], day(r)), day(r))
    return {a: max(login_last[r["login_id"]] for r in rows if (r["email"], r["request_id"]) == a) for a in apps}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["R1", "R2", "R3"]), st.sampled_from(["L1", "L2"]), st.integers(0, 400)),
                min_size=1, max_size=12),
       st.sampled_from(["login", "request"]))
def test_anchors_match_brute_force(spark, picks, anchor_by):
    start = dt.date(2024, 1, 1)
    rows = [txn(request_id=req, login_id=login, date=(start + dt.timedelta(days=d)).isoformat(), deposits="1",
                description=f"t{i}") for i, (req, login, d) in enumerate(picks)]
    expected = brute_force_anchors(rows, anchor_by)
    series = daily_series(typed_transactions(bronze(spark, numbered(rows))), anchor_by=anchor_by)
    got = {(r["email"], r["request_id"]): r["most_recent_statement_date"].date()
           for r in series.select("email", "request_id", "most_recent_statement_date").distinct().collect()}
    assert got == expected
