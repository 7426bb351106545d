"""The operators over the corpus tables of a folder, each as one ready-to-run query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import work_folder
from tallyline.llm import archives, bpe, decontamination, fingerprints, language, personal_data, repeats, sharding, simhash, token_counts, toxicity, vector_codes
from tallyline.llm.scratch import Scratch
from tallyline.sources.tables import read_input

BPE_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
# Tokens that a training sequence holds.
CONTEXT_TOKENS = 4096


def ranks_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BPE_FILE)


def pieces_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE)


def _fold(folds: int) -> F.Column:
    """A document's fold by its id, for telling apart what a model learns from and what it is tested on."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _sha256(column: str) -> F.Column:
    return F.sha2(F.col(column), 256)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item, and the items found."""
    found = decontamination.find_leaks(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item")))
    return found.select("doc_id", "n_words", decontamination.leaked_words().alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    scratch = Scratch(spark, "repeats")
    cut = repeats.cut_repeats(read_input(spark, sf_dir, "documents"), scratch)
    result = scratch.keep(cut.select("doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")))
    scratch.clear()
    return result


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents by shard and lists the shard of each as read back."""
    written = sharding.write_shards(read_input(spark, sf_dir, "documents"), work_folder(spark, "sharded"))
    return written.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard", "shard_bytes", "shard_docs")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read_input(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four of five folds of the labels."""
    docs, labels = read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "labels")
    model = toxicity.fit(toxicity.labelled_texts(docs, labels.where(_fold(5) != 0)))
    return toxicity.score(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    scratch = Scratch(spark, "bpe")
    ranks = bpe.read_ranks(ranks_path())
    decoded = bpe.decode(bpe.encode(read_input(spark, sf_dir, "documents"), ranks, scratch), ranks)
    result = scratch.keep(decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                         _sha256("ids").alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256")))
    scratch.clear()
    return result


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages to web archives and lists their records as read back."""
    index = archives.write_archives(read_input(spark, sf_dir, "pages"), archives.archive_folder(spark), "2024-01-01T00:00:00Z")
    return archives.read_records(index).drop("payload")


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well fingerprints recognise a text whose second half was replaced by the start of the next document."""
    docs = read_input(spark, sf_dir, "documents").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    terms = fingerprints.lexicon(docs)
    rows = fingerprints.with_next(fingerprints.add_fingerprint(docs, "text", "own", terms)).withColumn("n_chars", F.char_length("text").cast("long"))
    rows = rows.withColumn("edited", F.expr("concat(substring(text, 1, CAST(n_chars - n_chars DIV 2 AS INT)), substring(next_text, 1, CAST(n_chars DIV 2 AS INT)))"))
    rows = fingerprints.add_fingerprint(rows, "edited", "changed", terms)
    return rows.select("doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                       fingerprints.as_text("own").alias("fingerprint"), fingerprints.as_text("changed").alias("edited_fingerprint"),
                       fingerprints.likeness("own", "changed").alias("near_edited"), fingerprints.likeness("own", "next_own").alias("near_next"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three of four folds."""
    docs = read_input(spark, sf_dir, "documents")
    model = language.fit(docs.where(_fold(4) != 2).select("text", F.col("lang").alias("label")))
    return language.identify(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts of the plain kinds, their digest, and all spans."""
    docs = read_input(spark, sf_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    counts = [F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(F.col("plain").cast("binary"), 256).alias("base_sha256"), "spans")


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The compressed code of each embedding, and how far it is from the vector."""
    scratch = Scratch(spark, "codes")
    codes, books = vector_codes.compress(read_input(spark, sf_dir, "embeddings"), "embedding", scratch)
    digest = F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    result = scratch.keep(codes.select("vec_id", "code", "error", "label_error", digest))
    scratch.clear()
    return result


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one training sequence."""
    scratch = Scratch(spark, "token_counts")
    counts = token_counts.count_tokens(read_input(spark, sf_dir, "documents"), token_counts.read_vocabulary(pieces_path()), scratch)
    result = scratch.keep(counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))
    scratch.clear()
    return result
