"""Landed statement API responses: one JSON body per account fetch.

Bodies are parsed on the executors with ``from_json``, which also tells which
are no JSON (cut off, or plain-text errors), whatever their size. Each
transaction object is kept as its raw JSON text and read as a string map, so
unknown keys survive and a numeric ``Balance`` can be told from a text one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BODY_SCHEMA = (
    "Login struct<Id: string>, RequestId string, "
    "Statements array<struct<Id: string, AccountId: string, Transactions: array<string>>>, _malformed string"
)

# Transaction keys of a statement response, in document order.
TRANSACTION_KEYS = ["Date", "Description", "Withdrawals", "Deposits", "Amount", "Type", "Balance"]

OUTCOMES = ["ok", "empty", "unreadable", "failed"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (repeated landings of a response are copies)."""
    return responses.dropDuplicates(["response_id"])


def _transaction_count(doc: F.Column) -> F.Column:
    return F.aggregate(
        F.coalesce(doc.getField("Statements"), F.array()),
        F.lit(0),
        lambda acc, s: acc + F.coalesce(F.size(s.getField("Transactions")), F.lit(0)),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Each landed row with its parsed document and outcome: ok, empty, unreadable or failed."""
    doc = F.from_json("body", BODY_SCHEMA, {"columnNameOfCorruptRecord": "_malformed"})
    outcome = (
        F.when(F.col("status_code") != 200, F.lit("failed"))
        .when(~F.col("_valid"), F.lit("unreadable"))
        .when(_transaction_count(F.col("_doc")) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    valid = F.col("_doc").isNotNull() & F.col("_doc._malformed").isNull()
    return responses.withColumn("_doc", doc).withColumn("_valid", valid).withColumn("outcome", outcome)


def statement_reject_counts(responses: DataFrame) -> DataFrame:
    """Distinct responses and repeated landings per outcome."""
    per_response = responses.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("status_code").alias("status_code"),
        F.first("body").alias("body"),
    )
    classified = classify_responses(per_response)
    return classified.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.col("rows") - 1).cast("long").alias("repeats"),
    )


def _numeric_text(raw: F.Column, key: str) -> F.Column:
    """True when the raw JSON object's ``key`` holds a number rather than a string."""
    return raw.rlike(rf'(?i)"{key}"\s*:\s*-?[0-9]')


def _as_text(raw: F.Column, value: F.Column, key: str) -> F.Column:
    """A transaction value as text; a JSON number is written with two decimals."""
    return F.when(_numeric_text(raw, key), value.try_cast("decimal(38,2)").cast("string")).otherwise(value)


def accepted_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses with status 200 and a valid JSON body, parsed."""
    return classify_responses(distinct_responses(responses)).filter((F.col("status_code") == 200) & F.col("_valid"))


def flatten_statement_responses(responses: DataFrame) -> DataFrame:
    """One row per transaction of every accepted response.

    Carries response_id, statement_pos and seq (1-based positions of the
    statement and of the transaction in it), the statement's AccountId, the
    body's RequestId and Login.Id, and the transaction's fields as text
    (Amount as double). A missing key gives NULL.
    """
    docs = accepted_responses(responses)
    statements = docs.select(
        "response_id",
        F.col("_doc.RequestId").alias("request_id"),
        F.col("_doc.Login.Id").alias("login_id"),
        F.posexplode("_doc.Statements").alias("statement_idx", "statement"),
    )
    txns = statements.select(
        "response_id",
        (F.col("statement_idx") + 1).cast("long").alias("statement_pos"),
        F.col("statement.AccountId").alias("account_id"),
        "request_id", "login_id",
        F.posexplode("statement.Transactions").alias("txn_idx", "raw"),
    )
    fields = F.from_json("raw", "map<string,string>")
    return txns.withColumn("_m", fields).select(
        "response_id", "statement_pos",
        (F.col("txn_idx") + 1).cast("long").alias("seq"),
        "account_id", "request_id", "login_id",
        F.col("_m")["Date"].alias("date"),
        F.col("_m")["Description"].alias("description"),
        F.col("_m")["Withdrawals"].alias("withdrawals"),
        F.col("_m")["Deposits"].alias("deposits"),
        F.col("_m")["Amount"].try_cast("double").alias("amount"),
        F.col("_m")["Type"].alias("type"),
        _as_text(F.col("raw"), F.col("_m")["Balance"], "Balance").alias("balance"),
    )


def response_transactions(responses: DataFrame, usable_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transactions of responses that are 200, valid JSON and fetched for a usable account.

    Returns (rows, skipped) where rows carry response_id, seq (1-based position
    within the whole response, statements in order), the response's
    account_id, login_id and request_id from the body, the parsed key map and
    the raw object; ``skipped`` counts distinct responses per reason.
    """
    classified = classify_responses(distinct_responses(responses))
    ids = usable_ids.select("account_id").distinct().withColumn("_usable", F.lit(True))
    tagged = classified.join(ids, "account_id", "left").withColumn(
        "reason",
        F.when(F.col("status_code") != 200, F.lit("failed"))
        .when(~F.col("_valid"), F.lit("unreadable"))
        .when(F.col("_usable").isNull(), F.lit("unmapped")),
    )
    skipped = tagged.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("responses"))
    accepted = tagged.filter(F.col("reason").isNull())
    all_txns = F.flatten(F.transform(F.coalesce(F.col("_doc.Statements"), F.array()),
                                     lambda s: F.coalesce(s.getField("Transactions"), F.array().cast("array<string>"))))
    rows = accepted.select(
        "response_id", "account_id",
        F.col("_doc.Login.Id").alias("login_id"),
        F.col("_doc.RequestId").alias("request_id"),
        F.posexplode(all_txns).alias("idx", "raw"),
    ).select(
        "response_id", (F.col("idx") + 1).cast("long").alias("seq"), "account_id", "login_id", "request_id", "raw",
        _lower_keys(F.from_json("raw", "map<string,string>")).alias("_m"),
    )
    return rows, skipped


def _lower_keys(entries: F.Column) -> F.Column:
    """A map with its keys in lower case; of keys that then coincide, the first counts."""
    return F.aggregate(
        F.map_entries(entries), F.expr("map()").cast("map<string,string>"),
        lambda seen, e: F.when(F.map_contains_key(seen, F.lower(e["key"])), seen).otherwise(F.map_concat(seen, F.create_map(F.lower(e["key"]), e["value"]))),
    )


def landed_transaction_rows(rows: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Typed landing rows from :func:`response_transactions`: lower-cased keys as columns."""
    cols = [
        "response_id", "seq", "account_id", "login_id", "request_id",
        F.col("_m")["date"].alias("date"),
        F.col("_m")["description"].alias("description"),
        F.col("_m")["withdrawals"].alias("withdrawals"),
        F.col("_m")["deposits"].alias("deposits"),
        F.col("_m")["amount"].try_cast("double").alias("amount"),
        F.col("_m")["type"].alias("type"),
        _as_text(F.col("raw"), F.col("_m")["balance"], "Balance").alias("balance"),
    ]
    cols += [F.col("_m")[k].alias(k) for k in extra_keys]
    return rows.select(*cols)


def unknown_transaction_keys(rows: DataFrame) -> list[str]:
    """Distinct transaction keys beyond the standard ones (a small driver-side list of names)."""
    keys = rows.select(F.explode(F.map_keys("_m")).alias("k")).distinct()
    return sorted({r["k"] for r in keys.collect()} - {k.lower() for k in TRANSACTION_KEYS})


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Reads landed JSON arrays of transaction records, one array per file.

    The folder is partitioned by ``request_id``; each file holds one flat JSON
    array. One row per object: request_id, position (1-based in its array) and
    the seven transaction keys as columns; absent keys give NULL.
    """
    # Naming the types keeps ids such as 0012 as they are.
    docs = spark.read.schema("value string, request_id string").option("wholetext", "true").text(path)
    items = docs.select("request_id", F.posexplode(F.from_json("value", "array<string>")).alias("idx", "raw"))
    m = F.from_json("raw", "map<string,string>")
    return items.withColumn("_m", m).select(
        "request_id",
        (F.col("idx") + 1).cast("long").alias("position"),
        F.col("_m")["Date"].alias("date"),
        F.col("_m")["Description"].alias("description"),
        F.col("_m")["Withdrawals"].alias("withdrawals"),
        F.col("_m")["Deposits"].alias("deposits"),
        F.col("_m")["Amount"].try_cast("double").alias("amount"),
        F.col("_m")["Type"].alias("type"),
        _as_text(F.col("raw"), F.col("_m")["Balance"], "Balance").alias("balance"),
    )
