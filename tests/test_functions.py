from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.functions.dates import iso_day
from tallyline.functions.money import half_away_div, parse_money
from tallyline.functions.names import ColumnNameCollision, normalized_names

import pytest


def reference_half_away(n: int, d: int) -> int:
    q, r = divmod(abs(n), d)
    if 2 * r >= d:
        q += 1
    return q if n >= 0 else -q


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=30))
def test_half_away_div_matches_integer_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_away_div("n", "d")).collect()]
    assert got == [reference_half_away(n, d) for n, d in pairs]


def test_parse_money(spark):
    texts = ["1,200.50", "", "N/A", " 5 ", "-3.10", "0.00", None, "n/a", "12"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [None if r[0] is None else float(r[0]) for r in df.select(parse_money("t")).collect()]
    assert got == [1200.50, None, None, 5.0, -3.10, 0.0, None, None, 12.0]


def test_iso_day_accepts_day_and_time_only(spark):
    texts = ["2024-01-10", "2024-01-10 14:30:00", " 2024-01-10 ", "10/01/2024", "2024-02-30", "", "2024-01-10T14:30:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_day("t")).collect()]
    import datetime as dt
    day = dt.date(2024, 1, 10)
    assert got == [day, day, day, None, None, None, None]


def test_normalized_names_and_collisions():
    assert normalized_names(["Date", "Account Type", "In/Out"]) == ["date", "account_type", "in_out"]
    with pytest.raises(ColumnNameCollision):
        normalized_names(["Date", "date"])
