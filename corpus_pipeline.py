"""Prepares a corpus for training a language model, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables, and returns documents. ``run`` writes what a stage keeps
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import work_folder
from tallyline.llm import bpe, decontamination, language, personal_data, simhash
from tallyline.llm.queries import ranks_path
from tallyline.llm.scratch import Scratch
from tallyline.sources.tables import read_input


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any text in a language; the others get the language found as their ``lang``."""
    return language.label_documents(docs, language.fit(docs.select("text", F.col("lang").alias("label"))))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.drop_leaked(docs, read_input(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts; no document goes."""
    redacted = personal_data.redact(docs, personal_data.fit(docs))
    return redacted.withColumn("n_chars", F.char_length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and how many bytes they decode to."""
    scratch = Scratch(spark, "encoded")
    ranks = bpe.read_ranks(ranks_path())
    encoded = bpe.decode(bpe.encode(docs, ranks, scratch), ranks)
    result = scratch.keep(encoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.octet_length("decoded").cast("long").alias("n_bytes")))
    scratch.clear()
    return result


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_copies),
    ("decontamination", without_benchmark),
    ("personal_data", redact_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the encoded corpus."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
