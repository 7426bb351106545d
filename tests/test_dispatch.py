"""Pending applications are sent once, also if a run dies between its two writes."""

import datetime as dt
import json

import pytest

from builders import bronze, numbered, txn
from tallyline.operators.enrich import typed_transactions
from tallyline.operators.metrics import credit_metrics
from tallyline.plans import dispatch
from tallyline.plans.jobs import Lake
from tallyline.sources.lake import overwrite_table

LEDGER = "email string, request_id string, status string, updated_at timestamp_ntz"
DAY = dt.datetime(2024, 3, 1)


def prepared(spark, scratch):
    """A lake whose made-up ledger has a row of each kind, and metrics for three applications."""
    rows = [("a@example.test", "R1", "PENDING", DAY), ("b@example.test", "R2", "SCORED", DAY), ("A@example.test", "R1", "PENDING", DAY), ("c@example.test", "R3", "PENDING", DAY)]
    lake = Lake(f"{scratch}/lake")
    overwrite_table(spark.createDataFrame(rows, LEDGER), lake.ledger)
    people = [("a@example.test", "R1"), ("b@example.test", "R2"), ("c@example.test", "R3")]
    silver = bronze(spark, numbered([txn(email=e, request_id=r, login_id=r, date="2024-02-01", deposits="12.50") for e, r in people]))
    return lake, credit_metrics(typed_transactions(silver)).checkpoint()


def statuses(df):
    return sorted((r.email, r.status) for r in df.collect())


SENT = [("A@example.test", "PENDING"), ("a@example.test", "SENT"), ("b@example.test", "SCORED"), ("c@example.test", "SENT")]


def test_pending_applications_with_metrics_are_sent_once(spark, scratch):
    lake, metrics = prepared(spark, scratch)
    first = dispatch.dispatch_pending(metrics, lake)
    assert statuses(first) == SENT
    documents = {r.email: r.request_json for r in first.collect()}
    assert json.loads(documents["a@example.test"])["data"]["revenue_total"] == 12.5
    assert documents["A@example.test"] is None and documents["b@example.test"] is None
    again = dispatch.dispatch_pending(metrics, lake)
    assert statuses(again) == SENT == statuses(lake.read(spark, "application_status"))
    assert [r.request_json for r in again.collect()] == [None] * 4
    assert dispatch.sent_requests(spark, lake).count() == 2


def test_a_run_that_dies_before_the_ledger_is_completed(spark, scratch, monkeypatch):
    lake, metrics = prepared(spark, scratch)

    def dies(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr(dispatch, "overwrite_table", dies)
    with pytest.raises(RuntimeError):
        dispatch.dispatch_pending(metrics, lake)
    monkeypatch.undo()
    assert ("a@example.test", "PENDING") in statuses(lake.read(spark, "application_status"))
    assert statuses(dispatch.dispatch_pending(metrics, lake)) == SENT
    assert dispatch.sent_requests(spark, lake).count() == 2


def test_an_application_queued_anew_is_sent_again(spark, scratch):
    lake, metrics = prepared(spark, scratch)
    dispatch.dispatch_pending(metrics, lake)
    overwrite_table(spark.createDataFrame([("a@example.test", "R1", "PENDING", DAY + dt.timedelta(days=9))], LEDGER), lake.ledger)
    assert statuses(dispatch.dispatch_pending(metrics, lake)) == [("a@example.test", "SENT")]
    assert dispatch.sent_requests(spark, lake).count() == 3
