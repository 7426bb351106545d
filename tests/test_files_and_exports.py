"""What goes in and out of the lake as files: exports, long values, landed responses, and the read-only SQL runner."""

import glob
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tallyline.operators.enrich import enriched_rows
from tallyline.operators.quality import ReadOnlyViolation, run_query
from tallyline.functions.money import money_double
from tallyline.sources.responses import flatten_statement_responses, landed_transaction_rows, response_transactions, unknown_transaction_keys


@pytest.mark.parametrize("text", ["WITH c AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{0}' USING csv SELECT * FROM c", "INSERT OVERWRITE DIRECTORY '{0}' USING csv SELECT 1",
                                  "CREATE TABLE made USING csv LOCATION '{0}' AS SELECT 1 AS a", "DROP TABLE IF EXISTS made", "SELECT 1; SELECT 2", ""])
def test_writes_are_refused(spark, scratch, text):
    with pytest.raises(ReadOnlyViolation):
        run_query(spark, text.format(os.path.join(scratch, "out")))
    assert os.listdir(scratch) == []


def test_queries_are_accepted(spark):
    assert run_query(spark, "SELECT ';' AS a;").first().a == ";"
    assert [r.id for r in run_query(spark, "WITH t AS (SELECT * FROM range(3)) SELECT id FROM t -- all\nORDER BY id DESC").collect()] == [2, 1, 0]
    assert run_query(spark, "SHOW TABLES").columns


def test_amounts_are_published_unrounded(spark):
    texts = ["12.345", " 1,200.50 ", "0.004", "12345678901234567.5", "", "N/A", "NaN", "1d", "-.5", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(money_double("t")).collect()
    assert [r[0] for r in found] == [12.345, 1200.5, 0.004, 12345678901234567.5, None, None, None, None, -0.5, None]


def responses(spark, transactions, response_id=1):
    body = json.dumps({"Login": {"Id": "L"}, "RequestId": "R", "Statements": [{"Id": "S", "AccountId": "A", "Transactions": transactions}]})
    return spark.createDataFrame([(response_id, "L", "R", "A", 200, body), (2, "L", "R", "A", 200, body[:-9]), (3, "L", "R", "A", 200, "plain text")],
                                 "response_id bigint, login_id string, request_id string, account_id string, status_code int, body string")


def test_keys_of_any_case_are_landed(spark):
    """Made-up transactions whose keys differ in case."""
    rows, skipped = response_transactions(responses(spark, [{"date": "2024-01-02", "BALANCE": 5, "Note": "a", "note": "b"}]), spark.createDataFrame([("A",)], "account_id string"))
    landed = landed_transaction_rows(rows, unknown_transaction_keys(rows)).collect()
    assert [(r.date, r.balance, r.note, r.amount) for r in landed] == [("2024-01-02", "5.00", "a", None)]
    assert [tuple(r) for r in skipped.collect()] == [("unreadable", 2)]


def test_large_bodies_keep_their_transactions(spark):
    """A body of more than 128 MB, beyond what Spark's variant type can hold."""
    count = 130_000
    item = F.concat(F.lit('{"Date":"2024-01-02","Description":"'), F.repeat(F.substring(F.col("id").cast("string"), 1, 1), 1000), F.lit('"}'))
    body = F.concat(F.lit('{"Statements":[{"Transactions":['), F.repeat(F.concat(item, F.lit(",")), count - 1), item, F.lit("]}]}"))
    large = spark.range(1).select(F.lit(1).alias("response_id"), F.lit(200).alias("status_code"), body.alias("body"))
    assert flatten_statement_responses(large).count() == count


def test_rows_of_a_busy_login_are_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        login = F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise("busy")
        typed = spark.range(0, 60_000, 1, 8).select(login.alias("login_id"), F.current_date().alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
        joined = enriched_rows(typed)
        assert joined.groupBy("login_id").count().count() == 20_001
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
