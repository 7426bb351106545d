"""Byte-level BPE encoding and decoding of a whole corpus.

A corpus repeats its words endlessly, so each distinct word is encoded once.
Documents become lists of word numbers in the order of their positions; the
words of all segments meet in one shuffle, are encoded, and their token ids go
back to the segments that hold them, where documents are put together again.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.scratch import Scratch, bounded_batches
from tallyline.llm.words import one_array, runs
from tallyline.llm.workers import batch_work, group_work, pair_work

# The pattern that the vocabulary's words are split by.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Text whose documents share the numbers of their words.
SEGMENT_BYTES = 12 * 1024 * 1024
# Text whose distinct words, at most all of them, one task encodes.
BUCKET_BYTES = 64 * 1024 * 1024

_PARTS = "segment string, doc_id bigint, positions binary, bucket int, numbers binary, sizes binary, words binary"
_IDS = "segment string, numbers binary, sizes binary, ids binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a .tiktoken file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers with their lowest bytes first, then their second bytes and so on, which compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel() if planes else np.zeros(0, "<u4")


def _word_rows(segment: str, words: list[str], buckets: int) -> pa.RecordBatch:
    """A segment's distinct words, one row for each bucket that they are dealt to."""
    texts = [w.encode() for w in words]
    bucket = np.fromiter((zlib.crc32(t) % buckets for t in texts), np.int64, len(texts))
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for k in np.flatnonzero(np.diff(edges)).tolist():
        numbers = order[edges[k]:edges[k + 1]]
        chosen = [texts[n] for n in numbers.tolist()]
        rows.append((segment, None, None, k, _planes(np.diff(numbers, prepend=0)), _planes(np.array(list(map(len, chosen)))), b"".join(chosen)))
    return _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    names, kinds = zip(*(column.split() for column in _PARTS.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], types[kind]) for k, kind in enumerate(kinds)], names=list(names))


def _splitter(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(source):
        find = regex.compile(PATTERN).findall
        task, part, size = TaskContext.get().partitionId(), 0, 0
        numbers: defaultdict[str, int] = defaultdict()
        for batch in source:
            numbers.default_factory = numbers.__len__
            segment = f"{task}-{part}"
            yield _batch([(segment, doc_id, _planes(np.fromiter(map(numbers.__getitem__, find(text or "")), np.int64)), None, None, None, None)
                          for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())])
            size += batch.nbytes
            if size >= SEGMENT_BYTES:
                yield _word_rows(segment, list(numbers), buckets)
                numbers, part, size = defaultdict(), part + 1, 0
        if numbers:
            yield _word_rows(f"{task}-{part}", list(numbers), buckets)

    return batches


def _word_encoder(ranks) -> Callable[[pa.Table], pa.Table]:
    """Encodes the words of a bucket, each once, for all segments that hold them."""
    def encode_bucket(table: pa.Table) -> pa.Table:
        encode_word = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        known: dict[bytes, bytes] = {}
        sizes, ids = [], []
        for lengths, words in zip(table["sizes"].to_pylist(), table["words"].to_pylist()):
            ends = np.cumsum(_from_planes(lengths), dtype=np.int64).tolist()
            found = []
            for a, b in zip([0, *ends], ends):
                word = words[a:b]
                if word not in known:
                    known[word] = np.array(encode_word(word.decode()), "<u4").tobytes()
                found.append(known[word])
            sizes.append(_planes(np.array(list(map(len, found))) // 4))
            ids.append(_planes(np.frombuffer(b"".join(found), "<u4")))
        return pa.table({"segment": table["segment"], "numbers": table["numbers"], "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(ids, pa.binary())})

    return encode_bucket


def _assemble(parts: pa.Table, encoded: pa.Table) -> pa.Table:
    """Puts the ids of a segment's documents together by the positions of their words."""
    rows = [[_from_planes(x) for x in encoded[c].to_pylist()] for c in ("numbers", "sizes", "ids")]
    numbers, sizes, flat = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in ([np.cumsum(n, dtype=np.int64) for n in rows[0]], *rows[1:]))
    lengths, starts = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    lengths[numbers] = sizes
    starts[numbers] = np.cumsum(sizes, dtype=np.int64) - sizes
    docs = []
    for positions in parts["positions"].to_pylist():
        at = _from_planes(positions)
        docs.append(flat[runs(starts[at], lengths[at])].astype("<u4").tobytes() if len(at) else b"")
    return pa.table({"doc_id": one_array(parts["doc_id"]), "ids": pa.array(docs, pa.binary())})


def encode(docs: DataFrame, ranks: dict[bytes, int], scratch: Scratch) -> DataFrame:
    """The token ids of each document: doc_id, ids (little-endian unsigned 32-bit numbers, one after the other).

    A null or empty text has no ids. Repeated rows each get a row. The result
    reads tables of ``scratch``; clear that when the result is written.
    """
    spark = docs.sparkSession
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = columns.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = scratch.save_grouped(columns.mapInArrow(batch_work(_splitter(1 + size // BUCKET_BYTES)), _PARTS), "segment")
    words = parts.where("bucket IS NOT NULL").select("bucket", "segment", "numbers", "sizes", "words")
    encoded = words.groupBy("bucket").applyInArrow(group_work(_word_encoder(spark.sparkContext.broadcast(ranks))), _IDS)
    texts = parts.where("bucket IS NULL").select("segment", "doc_id", "positions")
    return texts.groupBy("segment").cogroup(encoded.groupBy("segment")).applyInArrow(pair_work(_assemble), "doc_id bigint, ids binary")


def _decoder(tokens) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(source):
        table = tokens.value
        lengths = np.array([len(t) for t in table], np.int64)
        starts = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b"".join(table), np.uint8)
        for batch in source:
            texts = []
            for ids in batch.column(1).to_pylist():
                at = np.frombuffer(ids, "<u4") if ids else np.zeros(0, "<u4")
                texts.append(flat[runs(starts[at], lengths[at])].tobytes() if len(at) else b"")
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return batches


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes of each row's ids, by joining the table of the tokens' bytes.

    The vocabulary bounds that table, so every task holds it. Null ids decode to no bytes.
    """
    bounded_batches(encoded.sparkSession)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    sent = encoded.sparkSession.sparkContext.broadcast(table)
    return encoded.select("doc_id", "ids").mapInArrow(batch_work(_decoder(sent)), "doc_id bigint, ids binary, decoded binary")
