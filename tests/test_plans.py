"""Plan checks on the core jobs: no row-at-a-time Python, no Cartesian product, no unpartitioned window."""

import pytest

from builders import bronze, numbered, txn
from tallyline.operators.enrich import enriched_transactions, typed_transactions
from tallyline.operators.metrics import credit_metrics
from tallyline.operators.series import daily_series


@pytest.fixture(scope="module")
def frames(spark):
    df = bronze(spark, numbered([txn(date=f"2024-01-{d:02d}", deposits="5", balance="9", description=str(d)) for d in range(1, 20)]))
    typed = typed_transactions(df)
    return {"metrics": credit_metrics(typed), "daily": daily_series(typed), "enriched": enriched_transactions(df)}


@pytest.mark.parametrize("name", ["metrics", "daily", "enriched"])
def test_plan_shape(frames, name):
    plan = frames[name]._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_long_tables_are_not_shuffled_to_find_anchors(spark):
    df = bronze(spark, numbered([txn(date="2024-01-01", description=str(d)) for d in range(9)]))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = enriched_transactions(df)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
