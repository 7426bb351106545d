"""Whole jobs over a small folder of tables. All people, accounts and amounts are made up."""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from builders import BRONZE_SCHEMA, numbered, txn
from tallyline.operators.quality import differing_rows, digests
from tallyline.plans import queries as q
from tallyline.schemas import BRONZE_COLUMNS, MERGE_KEYS
from tallyline.sources.lake import new_rows
from tallyline.sources.responses import read_json_records

T = dt.datetime(2024, 3, 1)
TABLES = {
    "bank_accounts": ("entry_no bigint, account_id string, account_number string, account_type string, balance struct<current: double>, holder struct<name: string, email: string>, institution string, statement_file string", [
        (1, "A1", "11", "checking", (5.0,), ("Pat", " Pat@X.test"), "Bank", "one.csv"),
        (2, "A2", "22", "savings", None, ("Pat", "pat@x.test"), "Bank", "two.csv"),
        (3, "A1", "33", "late entry", None, None, "Bank", None),
        (4, "A4", " ", "no number", None, ("Kim", "kim@x.test"), "Bank", "absent.csv"),
    ]),
    "statement_files": ("file_name string, content string, landed_at timestamp_ntz", [
        ("one.csv", 'Date,Description,Withdrawals,Deposits,Balance\r\n2024-01-01,"a, b",,10,110\r\n2024-01-02,c,4,,106\r\n', T),
        ("two.csv", "Description,Date,Amount,Balance\nc,2024-01-02,7,1\nc,2024-01-03,-7,1", T),
        ("unmapped.csv", "Date\n2024-01-09\n", T),
    ]),
    "statement_responses": ("response_id bigint, login_id string, request_id string, account_id string, status_code int, received_at timestamp_ntz, body string", [
        (1, "L", "R", "A1", 200, T, json.dumps({"Login": {"Id": "L"}, "RequestId": "R", "Statements": [{"Id": "S", "AccountId": "A1", "Transactions": [
            {"Date": "2024-01-05", "Description": "x", "Deposits": "3", "Withdrawals": "", "Amount": 3.0, "Type": "credit", "Balance": 12.5}]}]})),
        (2, "L", "R", "A4", 200, T, json.dumps({"Login": {"Id": "L"}, "RequestId": "R", "Statements": [{"Id": "S", "AccountId": "A4", "Transactions": [{"Date": "2024-01-06"}]}]})),
        (3, "L", "R", "A2", 500, T, "down"),
    ]),
    "application_status": ("email string, request_id string, status string, updated_at timestamp_ntz", [("pat@x.test", "R1", "SENT", T), ("gone@x.test", "R8", "PENDING", T)]),
    "decision_responses": ("response_id bigint, entity_id string, http_status int, received_at timestamp_ntz, body string", [
        (1, "R1", 202, T, '{"status": "PENDING"}'), (2, "R1", 200, T + dt.timedelta(hours=1), '{"data": {"risk_tier": "B", "credit_limit": 900}}')]),
}
BRONZE = (numbered([txn(email="pat@x.test", date="2024-02-01", deposits="100", description="a"), txn(email="pat@x.test", date="2024-02-02", withdrawals="30", description="b")], 1)
          + numbered([txn(email="pat@x.test", date="2024-02-01", deposits="100", description="a"), txn(email="kim@x.test", request_id="R2", login_id="L2", date="2024-02-03", description="c")], 2))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([tuple(r[c] for c in BRONZE_COLUMNS) for r in BRONZE], BRONZE_SCHEMA).write.parquet(f"{folder}/bronze_transactions.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=repr)


LINES = [("A1", 1, "a, b", 10.0, "credit"), ("A1", 2, "c", -4.0, "debit"), ("A2", 1, "c", 0.0, "debit"), ("A2", 2, "c", 0.0, "debit")]


def test_only_usable_accounts_are_ingested(spark, tables):
    found = rows(q.ingest_statement_responses(spark, tables), "response_id", "seq", "account_id", "login_id", "request_id", "date", "amount", "balance")
    assert found == [(1, 1, "A1", "L", "R", "2024-01-05", 3.0, "12.50")]


def test_decisions_stand_beside_the_metrics(spark, tables):
    found = rows(q.decision_intake(spark, tables), "email", "revenue_total", "http_status", "has_data", "risk_tier", "credit_limit")
    assert found == [("kim@x.test", 0.0, None, None, None, None), ("pat@x.test", 100.0, 200, True, "B", 900.0)]


def test_a_rerun_changes_nothing(spark, tables):
    assert rows(q.reconcile_rerun(spark, tables)) == [("ledger", 3, 3, 0, 0), ("silver", 3, 3, 0, 0)]


def test_models_are_written_whole(spark, tables):
    assert dict(rows(q.materialize_models(spark, tables))) == {
        "stg_transactions": 3, "int_transactions_enriched": 3, "dim_calendar": 1096, "fct_daily_transactions_by_customer": 730, "fct_credit_metrics_by_customer": 2}


def test_digests_name_the_row_that_changed(spark):
    table = spark.range(5000).select("id", F.when(F.col("id") % 3 > 0, "x").alias("a"), F.when(F.col("id") % 3 == 0, "x").alias("b"))
    shuffled = table.repartition(7).select("b", "id", "a")
    assert [df.count() for df in differing_rows(table, shuffled)] == [0, 0]
    changed = table.withColumn("a", F.when(F.col("id") == 77, "y").otherwise(F.col("a")))
    assert [rows(df) for df in differing_rows(table, changed.union(table.where("id = 5")))] == [[(77, "x", None)], [(5, "x", None), (77, "y", None)]]
    # Values that only swap their columns are another row.
    assert digests(table).exceptAll(digests(table.selectExpr("id", "b AS a", "a AS b"))).count() > 0


def test_request_ids_of_digits_keep_their_zeros(spark, scratch):
    spark.createDataFrame([("0012", '[{"Date": "2024-01-01"}]'), ("7", "[]")], "request_id string, value string").write.partitionBy("request_id").text(f"{scratch}/json")
    assert rows(read_json_records(spark, f"{scratch}/json"), "request_id", "date") == [("0012", "2024-01-01")]


def test_a_busy_key_is_split_when_merging_into_a_table(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        keys = [F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise("busy").alias(k) for k in MERGE_KEYS]
        batch = spark.range(0, 60_000, 1, 8).select(*keys, F.sha2(F.col("id").cast("string"), 256).alias("text"))
        fresh = new_rows(batch, batch.where("email = 'busy'").limit(3), MERGE_KEYS)
        assert len(fresh.collect()) == 20_000
        assert "skew=true" in fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
