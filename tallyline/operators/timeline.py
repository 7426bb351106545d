"""How far each application got, from its request to a decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.decision import flatten_decisions
from tallyline.schemas import APP_KEYS

_REQUEST_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def application_timeline(bronze: DataFrame, ledger: DataFrame, responses: DataFrame) -> DataFrame:
    """One row for each application that was landed or is in the ledger: its times, polls and stage.

    Stages are ``registered`` (in the ledger only), ``landed`` (has
    transactions), ``waiting`` (the decision service was asked), ``decided``
    and ``failed`` (it answered without a decision). Responses belong to every
    application with their request id. Unreadable request times are skipped.
    """
    asked = F.trim("request_date_time")
    landed = bronze.groupBy(*[F.coalesce(k, F.lit("")).alias(k) for k in APP_KEYS]).agg(
        F.min(F.when(asked.rlike(_REQUEST_TIME), asked.try_cast("timestamp_ntz"))).alias("requested_at"),
        F.min("loaded_at").cast("timestamp_ntz").alias("first_landed_at"), F.max("loaded_at").cast("timestamp_ntz").alias("last_landed_at"))
    recorded = ledger.select(*APP_KEYS, F.col("status").alias("ledger_status")).distinct()
    polls = responses.where("http_status = 202").groupBy("entity_id").agg(F.count_distinct("response_id").alias("polls"))
    final = flatten_decisions(responses).select("entity_id", "http_status", "has_data", F.col("received_at").cast("timestamp_ntz").alias("received_at"))
    answers = final.join(polls, "entity_id", "left").withColumnRenamed("entity_id", "request_id")

    waiting = F.col("http_status") == 202
    decided_at = F.when(~waiting, F.col("received_at"))
    stage = (F.when(waiting, "waiting").when(F.col("has_data"), "decided").when(F.col("http_status").isNotNull(), "failed")
             .when(F.col("first_landed_at").isNotNull(), "landed").otherwise("registered"))
    return landed.join(recorded, APP_KEYS, "full").join(answers, "request_id", "left").select(
        *APP_KEYS, "requested_at", "first_landed_at", "last_landed_at", "ledger_status", F.coalesce("polls", F.lit(0)).cast("long").alias("polls"),
        decided_at.alias("decided_at"), (F.timestamp_diff("MICROSECOND", F.col("requested_at"), decided_at) / 3.6e9).alias("hours_to_decision"), stage.alias("stage"))
