"""One application, login and account whose rows sit on every lookback boundary.

The anchor is 2024-02-09, so the 90, 180 and 365-day cutoffs are 2023-11-11,
2023-08-13 and 2023-02-09. Expected values are worked out by hand.
"""

import datetime as dt

import pytest

from builders import bronze, numbered, txn
from tallyline.operators.enrich import typed_transactions
from tallyline.operators.metrics import credit_metrics
from tallyline.operators.series import daily_series

ROWS = [
    ("2023-02-09", "1000", "", "1000"),
    ("2023-08-12", "50", "", "1050"),
    ("2023-08-13", "200", "", "1250"),
    ("2023-11-10", "", "150", "1100"),
    ("2023-11-11", "300", "", "1400"),
    ("2023-11-11", "", "400", "1000"),
    ("2024-01-15", "", "100", ""),
    ("2024-02-09", "500", "", "1400"),
]


@pytest.fixture(scope="module")
def typed(spark):
    rows = numbered([txn(date=d, deposits=dep, withdrawals=wd, balance=bal, description=f"line {i}")
                     for i, (d, dep, wd, bal) in enumerate(ROWS)])
    return typed_transactions(bronze(spark, rows))


def _by_date(df):
    return {r["date"]: r for r in df.collect()}


@pytest.mark.parametrize("year_aware", [False, True])
def test_daily_series(typed, year_aware):
    days = _by_date(daily_series(typed, year_aware=year_aware))
    assert len(days) == 365
    assert min(days) == dt.date(2023, 2, 10) and max(days) == dt.date(2024, 2, 9)
    assert sum(1 for r in days.values() if r["revised_average_balance"] is None) == 183
    expect = {
        dt.date(2023, 8, 12): (1050.0, 50.0, 250.0),
        dt.date(2023, 8, 13): (1250.0, 200.0, 250.0),
        dt.date(2023, 11, 10): (1100.0, None, None),
        dt.date(2023, 11, 11): (1200.0, 300.0, 300.0),
        dt.date(2024, 1, 15): (1200.0, None, None),
        dt.date(2024, 2, 9): (1400.0, 500.0 if year_aware else 1500.0, 500.0 if year_aware else 1500.0),
    }
    for day, (bal, rev, week) in expect.items():
        r = days[day]
        assert (r["revised_average_balance"], r["daily_revenue"], r["weekly_revenue"]) == (bal, rev, week), day
    anchor = days[dt.date(2024, 2, 9)]
    assert anchor["most_recent_statement_date"] == dt.datetime(2024, 2, 9)
    assert anchor["most_recent_statement_date_minus_90d"] == dt.date(2023, 11, 11)
    assert anchor["most_recent_statement_date_minus_180d"] == dt.date(2023, 8, 13)
    assert anchor["most_recent_statement_date_minus_365d"] == dt.date(2023, 2, 9)


@pytest.mark.parametrize("year_aware", [False, True])
def test_credit_metrics(typed, year_aware):
    (m,) = credit_metrics(typed, year_aware=year_aware).collect()
    assert m["revenue_total"] == m["revenue_total_credit"] == 2050.0
    assert m["revenue_recent_90d"] == 800.0
    assert m["revenue_91_to_180d"] == 200.0
    assert m["debits_total"] == 650.0
    assert m["debits_recent_90d"] == 500.0
    assert m["debits_91_to_180d"] == 150.0
    assert m["credit_card_payments"] == m["credit_card_recent_90d"] == m["credit_card_91_to_180d"] == 0
    assert m["existing_debt_payments_consideration"] == 0
    assert m["average_daily_balance"] == m["average_daily_balance_across_bank_accounts"] == 1225.0
    assert m["most_recent_balance_across_bank_accounts"] == 1400.0
    assert m["estimated_annual_revenue"] == 4100.0
    assert m["smart_revenue"] == 4100.0
    assert m["average_daily_revenue"] == 5.60
    assert m["average_daily_expense"] == 1.78
    assert m["average_weekly_revenue"] == (350.0 if year_aware else 683.33)
