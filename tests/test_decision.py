"""Policy scoring and the decision-service edge, with made-up policy tables and responses."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyline.operators.decision import (
    advance_status,
    approval_amounts,
    assign_line,
    assign_tier,
    cash_advance_offers,
    decision_report,
    decision_requests,
    flatten_decisions,
    risk_factors,
    score_factors,
)
from tallyline.schemas import DECISION_FIELDS, METRICS_COLUMNS

METRICS_DDL = ", ".join(
    f"{c} {'string' if c in ('request_id', 'email') else 'int' if c.startswith('credit_card') or c.startswith('existing') else 'double'}"
    for c in METRICS_COLUMNS
)


def metrics_row(**values):
    row = {c: 0.0 for c in METRICS_COLUMNS}
    row.update({c: 0 for c in METRICS_COLUMNS if c.startswith("credit_card") or c.startswith("existing")})
    row.update(values)
    return tuple(row[c] for c in METRICS_COLUMNS)


def metrics(spark):
    rows = [
        metrics_row(request_id="R1", email="a@example.test", average_daily_balance=1000.0, estimated_annual_revenue=24000.0,
                    most_recent_balance_across_bank_accounts=2000.0, revenue_recent_90d=300.0, revenue_91_to_180d=200.0,
                    debits_recent_90d=600.0),
        metrics_row(request_id="R2", email="b@example.test", average_daily_balance=None, estimated_annual_revenue=0.0,
                    most_recent_balance_across_bank_accounts=None, revenue_recent_90d=0.0, revenue_91_to_180d=0.0,
                    debits_recent_90d=0.0),
    ]
    return spark.createDataFrame(rows, METRICS_DDL)


BANDS = [("average_daily_balance_to_estimated_monthly_revenue", None, 0.5, 3), ("average_daily_balance_to_estimated_monthly_revenue", 0.5, None, 1),
         ("monthly_burn", None, 0.0, 1), ("monthly_burn", 0.0, None, 2),
         ("runway_months", None, 12.0, 3), ("runway_months", 12.0, None, 1)]


def bands(spark):
    return spark.createDataFrame(BANDS, "factor string, lower_bound double, upper_bound double, score int")


def tiers(spark):
    rows = [("A", None, 1.5, 0.2, 10000.0, 52, "weekly", 0.1, 1.2, 500.0), ("B", 1.5, None, 0.1, 5000.0, 26, "daily", 0.05, 1.3, 250.0)]
    return spark.createDataFrame(rows, "risk_tier string, min_score double, max_score double, capacity_pct double, guardrail double, "
                                       "length_weeks int, repayment_frequency string, card_advance_pct double, capital_factor double, approval_step double")


def test_risk_factors(spark):
    f = {r["request_id"]: r for r in risk_factors(metrics(spark)).collect()}
    a = f["R1"]
    assert a["average_daily_balance_to_estimated_monthly_revenue"] == 1000.0 / (24000.0 / 12)
    assert a["change_in_estimated_bank_revenue_qoq"] == 300.0 / 200.0 - 1
    assert a["monthly_burn"] == 100.0 and a["runway_months"] == 20.0
    b = f["R2"]
    assert b["average_daily_balance_to_estimated_monthly_revenue"] is None and b["debt_revenue_ratio"] is None
    assert b["runway_months"] is None


def test_scores_tiers_lines_and_approvals(spark):
    m = metrics(spark)
    scores = {r["request_id"]: r for r in score_factors(risk_factors(m), bands(spark)).collect()}
    # R1: ratio 0.5 -> 1, burn 100 -> 2, runway 20 -> 1.
    assert scores["R1"]["factors_scored"] == 3 and scores["R1"]["average_risk_score"] == 4 / 3
    tiered = assign_tier(score_factors(risk_factors(m), bands(spark)), tiers(spark))
    t = {r["request_id"]: r["risk_tier"] for r in tiered.collect()}
    assert t["R1"] == "A"
    lines = {r["request_id"]: r for r in assign_line(tiered, m, tiers(spark)).collect()}
    assert lines["R1"]["debt_maximum_capacity"] == 0.2 * 24000.0
    assert lines["R1"]["credit_limit"] == 4800.0
    approvals = {r["request_id"]: r for r in approval_amounts(assign_line(tiered, m, tiers(spark))).collect()}
    assert approvals["R1"]["credit_approval_amount"] == 4500.0


def test_rounding_toward_zero(spark):
    lines = spark.createDataFrame([("e", "r1", -730.0, 250.0), ("e", "r2", 730.0, 0.0), ("e", "r3", None, 250.0)],
                                  "email string, request_id string, credit_limit double, approval_step double")
    got = {r["request_id"]: r["credit_approval_amount"] for r in approval_amounts(lines).collect()}
    assert got == {"r1": -500.0, "r2": None, "r3": None}


def test_decision_requests_are_complete_json(spark):
    rows = metrics(spark).withColumn("average_daily_balance", F.when(F.col("request_id") == "R1", F.lit(float("nan"))))
    docs = {r["request_id"]: json.loads(r["request_json"]) for r in decision_requests(rows).collect()}
    assert set(docs) == {"R1", "R2"}
    d = docs["R1"]
    assert d["metadata"] == {"entity_id": "R1"} and d["control"] == {"execution_mode": "sync"}
    assert d["data"]["average_daily_balance"] is None and "average_daily_expense" not in d["data"]
    assert d["data"]["years_in_business"] == "More than 5 years" and d["data"]["email"] == "a@example.test"


def responses(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up decision-service polls.
    rows = [(1, "R1", 202, t, '{"status": "PENDING"}'),
            (2, "R1", 200, t + dt.timedelta(minutes=1), '{"data": {"risk_tier": "B", "credit_limit": 100, "runway_months": null}}'),
            (3, "R2", 202, t, '{"status": "PENDING"}'), (4, "R2", 202, t + dt.timedelta(minutes=1), '{"status": "PENDING"}'),
            (5, "R3", 500, t, "upstream timeout"), (5, "R3", 500, t, "upstream timeout")]
    return spark.createDataFrame(rows, "response_id long, entity_id string, http_status int, received_at timestamp_ntz, body string")


def test_flatten_decisions_picks_final_response(spark):
    d = {r["entity_id"]: r for r in flatten_decisions(responses(spark)).collect()}
    assert (d["R1"]["http_status"], d["R1"]["has_data"], d["R1"]["risk_tier"], d["R1"]["credit_limit"]) == (200, True, "B", 100.0)
    assert d["R1"]["runway_months"] is None
    assert (d["R2"]["http_status"], d["R2"]["received_at"]) == (202, dt.datetime(2024, 1, 1))
    assert (d["R3"]["http_status"], d["R3"]["has_data"]) == (500, False)


def test_advance_status(spark):
    ledger = spark.createDataFrame(
        [("a", "R1", "PENDING", dt.datetime(2023, 1, 1)), ("b", "R2", "PENDING", dt.datetime(2023, 1, 1)),
         ("c", "R3", "COMPLETED", dt.datetime(2023, 1, 1)), ("d", "R9", "PENDING", dt.datetime(2023, 1, 1))],
        "email string, request_id string, status string, updated_at timestamp_ntz")
    got = {r["request_id"]: (r["status"], r["updated_at"]) for r in advance_status(ledger, flatten_decisions(responses(spark))).collect()}
    assert got["R1"] == ("SCORED", dt.datetime(2024, 1, 1, 0, 1))
    assert got["R2"] == ("SENT", dt.datetime(2024, 1, 1))
    assert got["R3"] == ("COMPLETED", dt.datetime(2023, 1, 1))
    assert got["R9"] == ("PENDING", dt.datetime(2023, 1, 1))


def test_cash_advance_offers(spark):
    m = metrics(spark).withColumn("average_weekly_revenue", F.when(F.col("request_id") == "R1", F.lit(700.0)))
    tiered = assign_tier(score_factors(risk_factors(m), bands(spark)), tiers(spark))
    offers = {r["request_id"]: r for r in cash_advance_offers(assign_line(tiered, m, tiers(spark)), m, tiers(spark)).collect()}
    a = offers["R1"]
    # Tier A: card 10 %, factor 1.2, 52 weeks, step 500; credit limit 4,800 and remaining capacity 4,800.
    assert a["average_calculated_daily_revenue"] == 100.0 and a["daily_withdrawal"] == 100.0 * 0.1
    assert a["card_max_approval_amount"] == 10.0 * 364
    assert a["card_approval_amount"] == 3500.0
    assert a["length_multiplier_in_weeks"] == 52 and a["repayment_frequency"] == "weekly"
    assert abs(a["capital_max_approval_amount"] - 3640.0 / 1.2) < 1e-9
    assert a["capital_mca_approval_amount"] == 3000.0 and a["capital_approval_amount"] == 3000.0
    b = offers["R2"]
    # R2's burn of 0 scores 2, tier B, but it has no weekly revenue: terms without amounts.
    assert (b["risk_tier"], b["length_multiplier_in_weeks"], b["repayment_frequency"]) == ("B", 26, "daily")
    assert b["daily_withdrawal"] is None and b["card_approval_amount"] is None and b["capital_approval_amount"] is None
    untiered = spark.createDataFrame([("e", "R9", None, None, None, None)],
                                     "email string, request_id string, risk_tier string, credit_limit double, "
                                     "debt_remaining_capacity double, approval_step double")
    c = cash_advance_offers(untiered, m.limit(0), tiers(spark)).collect()[0]
    assert c["average_weekly_revenue"] is None and c["length_multiplier_in_weeks"] is None and c["card_max_approval_amount"] is None


def python_report(data: dict) -> list[tuple]:
    """The report of one decision with Python's own number formatting."""
    rows = []
    for name, kind in DECISION_FIELDS:
        value = data.get(name)
        share = name.endswith(("_ratio", "_qoq")) or "_to_" in name
        text = value if value is None or kind is StringType else f"{value * 100:,.2f}%" if share else f"{value:,.2f}"
        fits = [b for b in BANDS if b[0] == name and value is not None and (b[1] is None or b[1] <= value) and (b[2] is None or value < b[2])]
        edge = lambda x: "any" if x is None else f"{x:,.2f}"
        rows.append((name.replace("_", " "), text, fits[0][3] if fits else None, f"{edge(fits[0][1])} to {edge(fits[0][2])}" if fits else None))
    return rows


def test_decision_report_shows_values_and_bands(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up final decisions: one full, one with fields missing or null, one without data.
    full = {"average_risk_score": 1.6666666666666667, "average_daily_balance_to_estimated_monthly_revenue": 0.123456,
            "debt_revenue_ratio": 0.0, "change_in_estimated_bank_revenue_qoq": -0.5, "current_balance_to_avg_balance_in_last_6_months": 12.5,
            "monthly_burn": -1234567.891, "runway_months": 3.14159, "debt_maximum_capacity": 48000.0, "debt_used": 0,
            "debt_remaining_capacity": 48000.0, "debt_guardrail": 25000.0, "credit_limit": 25000.0, "credit_approval_amount": 25000.0,
            "average_weekly_revenue": 1000.5, "average_calculated_daily_revenue": 142.93, "daily_withdrawal": 14.29,
            "card_max_approval_amount": 7430.0, "card_approval_amount": 7000.0, "risk_tier": "A", "length_multiplier_in_weeks": 26,
            "repayment_frequency": "weekly", "capital_max_approval_amount": 6191.67, "capital_mca_approval_amount": 6000.0,
            "capital_approval_amount": 6000.0}
    sparse = {"risk_tier": None, "credit_limit": 999.999, "runway_months": None}
    rows = [(1, "R1", 200, t, json.dumps({"data": full})), (2, "R2", 200, t, json.dumps({"data": sparse})),
            (3, "R3", 500, t, "upstream timeout")]
    df = spark.createDataFrame(rows, "response_id long, entity_id string, http_status int, received_at timestamp_ntz, body string")
    got = {}
    for r in decision_report(flatten_decisions(df), bands(spark)).collect():
        got.setdefault(r["entity_id"], []).append((r["position"], r["label"], r["value"], r["score"], r["band"]))
    assert set(got) == {"R1", "R2"}
    for entity, data in (("R1", full), ("R2", sparse)):
        ordered = [row[1:] for row in sorted(got[entity])]
        assert ordered == python_report(data)
        assert [row[0] for row in sorted(got[entity])] == list(range(1, len(ordered) + 1))
