"""Sending pending applications to the decision service, each exactly once.

The outbox is what has been sent: a scorer takes the requests of a run as soon
as these are written whole. The status ledger follows it. A run that dies in
between leaves applications PENDING in the ledger that are in the outbox; the
next run marks them SENT without sending them again. An application that is
queued anew later has a later ``updated_at`` and is sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import stored
from tallyline.operators.decision import decision_requests
from tallyline.plans.jobs import Lake
from tallyline.schemas import APP_KEYS
from tallyline.sources.lake import complete_folders, overwrite_table

OUTBOX = "outbox"
_REQUEST = "email string, request_id string, queued_at timestamp_ntz, request_json string"


def sent_requests(spark: SparkSession, lake: Lake) -> DataFrame:
    """All requests of the outbox; those of a run that died while writing them are not among them."""
    runs = complete_folders(spark, lake.path(OUTBOX))
    return spark.read.schema(_REQUEST).parquet(*runs) if runs else spark.createDataFrame([], _REQUEST)


def _same_application(ledger: DataFrame, sent: DataFrame):
    """Whether a request was made for this very row of the ledger; NULLs are compared as values."""
    return (ledger["email"].eqNullSafe(sent["to_email"]) & ledger["request_id"].eqNullSafe(sent["to_request"])
            & ledger["updated_at"].eqNullSafe(sent["queued_at"]))


def _addressed(requests: DataFrame) -> DataFrame:
    return requests.select(F.col("email").alias("to_email"), F.col("request_id").alias("to_request"), "queued_at", "request_json")


def dispatch_pending(metrics: DataFrame, lake: Lake) -> DataFrame:
    """Sends a request for every PENDING application of the lake's ledger that has credit metrics.

    Writes the requests to the outbox, then the ledger with these applications
    as SENT. Returns the ledger's rows: email, request_id, status and, for those
    that became SENT now, request_json. PENDING applications without metrics
    wait. One dispatcher may run at a time.
    """
    spark = metrics.sparkSession
    ledger = lake.read(spark, "application_status").withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
    pending = ledger.where("status = 'PENDING'")
    waiting = pending.join(earlier := _addressed(sent_requests(spark, lake)), _same_application(pending, earlier), "left_anti")
    requests = waiting.select(*APP_KEYS, F.col("updated_at").alias("queued_at")).join(decision_requests(metrics), APP_KEYS)
    run = len(complete_folders(spark, lake.path(OUTBOX), every=True))
    requests.select("email", "request_id", "queued_at", "request_json").write.parquet(f"{lake.path(OUTBOX)}/{run:08}")

    sent = _addressed(sent_requests(spark, lake))
    moved = stored(ledger.join(sent, _same_application(ledger, sent) & (ledger["status"] == "PENDING"), "left").select(
        *APP_KEYS, F.when(F.col("request_json").isNull(), F.col("status")).otherwise("SENT").alias("status"),
        F.when(F.col("request_json").isNull(), F.col("updated_at")).otherwise(F.localtimestamp()).alias("updated_at"), "request_json"), "dispatched")
    overwrite_table(moved.drop("request_json"), lake.ledger, lake.fmt)
    return moved.drop("updated_at")
