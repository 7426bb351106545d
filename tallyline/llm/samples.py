"""Bounded samples of labelled texts, which models are fitted on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(hashed: F.Column, share: float) -> F.Column:
    """Whether a 64-bit hash is among the lowest, so many that they are about ``share`` of all, however small that is."""
    return hashed < int(share * 2 ** 64) - 2 ** 63


def even_share(rows: DataFrame, share: float) -> DataFrame:
    """The rows whose text has one of the lowest hashes."""
    return rows.where(_lowest(F.xxhash64("text"), share)) if share < 1 else rows


def _within(rows: DataFrame, max_rows: int, max_bytes: int) -> float:
    """The share of the rows that is within both bounds; ``size`` is the length of a row's text."""
    n, size = rows.agg(F.count("*"), F.sum(F.col("size").cast("long"))).first()
    return min(1.0, max_rows / n if n else 1.0, max_bytes / size if size else 1.0)


def labelled_sample(rows: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """About ``max_rows`` distinct rows (columns text, label) with about ``max_bytes`` of text, on the driver.

    All rows are taken if they are within both bounds, else an even share of
    them chosen by a hash of the text, the same on every run. Rows may bring
    the length of their text as ``size``.
    """
    if "size" not in rows.columns:
        rows = rows.withColumn("size", F.octet_length("text"))
    rows = rows.where("size IS NOT NULL AND label IS NOT NULL")
    chosen = even_share(rows, _within(rows, max_rows, max_bytes))
    return chosen.select("text", "label").distinct().orderBy(F.xxhash64("text"), "label").toArrow()


def texts_of_labels(docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """The texts of a bounded sample of labelled documents: text, label, size.

    ``labels`` have one row (id, label) for each document. Only ids, sizes and
    hashes of the texts are joined to them. One document of each text and label
    is then chosen, an even share of these taken, and only their texts are
    fetched; the bounds of the sample keep the table of chosen ids small.
    """
    known = docs.select("doc_id", F.octet_length("text").alias("size"), F.xxhash64("text").alias("hash")).where("text IS NOT NULL")
    distinct = known.join(labels, F.col("doc_id") == F.col("id")).groupBy("hash", "label").agg(F.min("id").alias("id"), F.max("size").alias("size"))
    share = _within(distinct, max_rows, max_bytes)
    chosen = distinct.where(_lowest(F.col("hash"), share)) if share < 1 else distinct
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("text", "label", "size")
