"""Dealing documents into shards of bounded size by extendible hashing.

Each document has a string of hash bits. A shard is a prefix of those bits; a
shard that is too large splits on its next bit, all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.llm.scratch import Scratch

# Text bytes of a shard, at most.
SHARD_BYTES = 64 * 1024 * 1024
# Bits that one pass over the documents' sizes looks ahead.
STEP = 10
# 64 bits from the id, then 64 that tell apart the rows that share it.
ALL_BITS = 128

ADDED = ("shard", "shard_bytes", "shard_docs", "shard_folder")


def _bits(value: F.Column) -> F.Column:
    return F.lpad(F.bin(F.xxhash64(value)), 64, "0")


def _directory(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """For each prefix of ``depth + STEP`` bits, the first shard on the way to it that fits, if any does."""
    level = F.sequence(F.lit(depth), F.lit(depth + STEP))
    same = Window.partitionBy("shard")
    return (
        rows.groupBy(F.substring("bits", 1, depth + STEP).alias("prefix"))
        .agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs"))
        .select("*", F.explode(level).alias("level"))
        .withColumn("shard", F.expr("substring(prefix, 1, level)"))
        .select("prefix", "level", "shard", F.sum("n_bytes").over(same).alias("shard_bytes"), F.sum("n_docs").over(same).alias("shard_docs"))
        .withColumn("fits", (F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1) | (F.col("level") == ALL_BITS))
        .groupBy("prefix")
        .agg(F.min(F.when(F.col("fits"), F.struct("level", "shard", "shard_bytes", "shard_docs"))).alias("found"))
    )


def _dealt(docs: DataFrame, columns: list[str], max_bytes: int, scratch: Scratch) -> DataFrame:
    """The given columns of each document as ``doc``, with its size, hash bits and shard.

    Only sizes and bits go through the passes; the documents are looked up in
    the directories of all passes at the end.
    """
    placed = scratch.save(docs.select(
        F.struct(*columns).alias("doc"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.concat(_bits(F.col("doc_id")), _bits(F.monotonically_increasing_id())).alias("bits")))
    rest, found = placed.select("n_bytes", "bits"), []
    for depth in range(0, ALL_BITS, STEP):
        prefix = F.substring("bits", 1, depth + STEP)
        directory = scratch.save(_directory(rest, depth, max_bytes))
        # A prefix is in the directory of a later pass only if no earlier one placed it.
        known = directory.where("found IS NOT NULL").select(F.col("prefix").alias(f"prefix{depth}"), F.col("found").alias(f"found{depth}"))
        placed = placed.join(known, prefix == F.col(f"prefix{depth}"), "left")
        found.append(f"found{depth}")
        too_large = directory.where("found IS NULL").select("prefix")
        if too_large.isEmpty():
            break
        rest = scratch.save(rest.join(too_large, prefix == F.col("prefix"), "left_semi"))
    return placed.withColumn("found", F.coalesce(*found)).select("doc", "n_bytes", "bits", "found.shard", "found.shard_bytes", "found.shard_docs")


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shard of each document: doc_id, n_bytes, shard, shard_bytes, shard_docs.

    ``shard`` is the shard's prefix of hash bits, '' if one shard holds
    everything. No shard's texts exceed ``max_bytes``, except that a single
    larger document is a shard by itself. A null text has no bytes; null and
    repeated ids are placed like others, and rows that share an id part only
    where they would overfill a shard together.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    result = scratch.keep(_dealt(docs, ["doc_id"], max_bytes, scratch).select("doc.doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs"))
    scratch.clear()
    return result


def write_shards(docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Writes the documents into a folder for each shard below the new ``folder`` and returns them as read back.

    They keep their columns and get shard, shard_bytes and shard_docs, as
    ``assign_shards`` describes them. A shard's folder is named after its bits,
    in the column shard_folder. Columns that the documents bring under these
    names, in any case, give way to the new ones.
    """
    columns = [c for c in docs.columns if c.lower() not in ADDED]
    scratch = Scratch(docs.sparkSession, "shards")
    # A few tasks share the work of each shard.
    placed = _dealt(docs, columns, max_bytes, scratch).repartition("shard", F.substring("bits", -3, 3))
    rows = placed.select("doc.*", "shard", "shard_bytes", "shard_docs", F.concat(F.lit("b"), "shard").alias("shard_folder"))
    rows.write.partitionBy("shard_folder").option("compression", "zstd").parquet(folder)
    scratch.clear()
    return docs.sparkSession.read.schema(rows.schema).parquet(folder).drop("shard_folder")
