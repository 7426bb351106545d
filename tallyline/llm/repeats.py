"""Removing passages that an earlier document already holds.

Two copies of a passage start at unrelated positions in their documents. A
difference cover is a set of residues of which, for any two offsets, some
shift of both lands in the set; so hashing only anchors (short windows) at
covered positions still gives every two long matches a common aligned anchor.
Anchors that other documents share then extend to the full windows around
them, and only those windows are compared.

Documents are handled in segments. A segment sends the hashes that it holds,
each once, to the buckets of a hash range and gets back one bit for each, so
a passage that a third of all documents share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.scratch import Scratch
from tallyline.llm.words import UNSPACED_BYTES, binary_column, long_array, number_words, one_array, runs, split_words
from tallyline.llm.workers import group_work, pair_work

# Words of a passage that count as a repeat.
WINDOW = 13
# Period and residues: every difference modulo the period is one of two residues.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
# Text of the documents that are handled together.
SEGMENT_BYTES = 16 * 1024 * 1024
# Bytes of hashes that one task compares at a time.
BUCKET_BYTES = 24 * 1024 * 1024

_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASHES = "bucket bigint, segment string, hashes binary, owners binary"
_FLAGS = "segment string, bucket bigint, flags binary"
_RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept_text binary"


def period_for(window: int) -> int:
    """The longest period whose anchors still have half the words of a window, or nearly."""
    fitting = [p for p in COVERS if p <= (window + 2) // 2]
    if not fitting:
        raise ValueError("a repeated passage needs 4 words at least")
    return max(fitting)


def _window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total *= _STEP
        total += hashes[k:k + n]
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


class _Segment:
    """The words of a segment's documents and the windows over them."""

    def __init__(self, table: pa.Table, window: int):
        self.window = window
        self.words = split_words(table["text"], UNSPACED_BYTES, lower=False)
        self.doc_ids = long_array(table["doc_id"])
        codes, terms = number_words(self.words)
        hashed = np.fromiter((xxhash.xxh3_64_intdigest(t) for t in terms.to_pylist()), np.uint64, len(terms))
        self.hashes = hashed[codes] if len(codes) else np.zeros(0, np.uint64)
        self.counts = np.diff(self.words.first)
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        self.left = np.repeat(self.words.first[1:], self.counts) - np.arange(len(codes))  # words up to the document's end

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Covered positions with a whole anchor, and the anchors' hashes."""
        period = period_for(self.window)
        length = self.window - period + 1
        place = np.arange(len(self.doc)) - np.repeat(self.words.first[:-1], self.counts)
        at = np.flatnonzero(np.isin(place % period, COVERS[period]) & (self.left >= length))
        return at, _window_hashes(self.hashes, length)[at]

    def candidates(self, anchor_flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows around anchors that other documents hold, and the windows' hashes."""
        period = period_for(self.window)
        at, hashes = self.anchors()
        _, inverse = np.unique(hashes, return_inverse=True)
        shared = at[anchor_flags[inverse]]
        near = np.zeros(len(self.doc) + 1, np.int64)
        first = np.maximum(shared - period + 1, self.words.first[self.doc[shared]])
        np.add.at(near, first, 1)
        np.add.at(near, shared + 1, -1)
        starts = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (self.left >= self.window))
        return starts, _window_hashes(self.hashes, self.window)[starts]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, size = TaskContext.get().partitionId(), 0
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([f"{task}-{size // SEGMENT_BYTES}"] * len(batch), pa.string()), *batch.columns], names=["segment", "doc_id", "text"])
        size += batch.nbytes


def _dealt(segment: str, hashes: np.ndarray, owners: np.ndarray, buckets: int) -> pa.Table:
    """Rows that send ascending hashes, with the smallest and largest owner of each, to their buckets."""
    edges = np.searchsorted(hashes, np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)) if buckets > 1 else np.zeros(0, np.int64)
    counts = np.diff(np.concatenate(([0], edges, [len(hashes)])))
    full = np.flatnonzero(counts)
    return pa.table({"bucket": pa.array(full.astype(np.int64)), "segment": pa.array([segment] * len(full), pa.string()),
                     "hashes": binary_column(hashes, counts[full]), "owners": binary_column(owners, counts[full])})


def _flags_of(table: pa.Table) -> np.ndarray:
    """A segment's flags in the order of its hashes."""
    rows = sorted(zip(table["bucket"].to_pylist(), table["flags"].to_pylist()))
    return np.frombuffer(b"".join(flags for _, flags in rows), bool)


def _send_anchors(window: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def send(table: pa.Table) -> pa.Table:
        segment = _Segment(table, window)
        at, hashes = segment.anchors()
        found, inverse = np.unique(hashes, return_inverse=True)
        low = np.full(len(found), len(segment.counts))
        high = np.zeros(len(found), np.int64)
        np.minimum.at(low, inverse, segment.doc[at])
        np.maximum.at(high, inverse, segment.doc[at])
        return _dealt(table["segment"][0].as_py(), found, low != high, buckets)

    return send


def _send_windows(window: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(table: pa.Table, flags: pa.Table) -> pa.Table:
        segment = _Segment(table, window)
        at, hashes = segment.candidates(_flags_of(flags))
        found, inverse = np.unique(hashes, return_inverse=True)
        owners = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(owners, inverse, segment.doc_ids[segment.doc[at]])
        return _dealt(table["segment"][0].as_py(), found, owners, buckets)

    return send


def _unpacked(table: pa.Table, kind) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"]]
    owners = np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table["owners"]])
    found, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    return np.array([len(x) for x in hashes]), owners, inverse


def _answer(table: pa.Table, flags: np.ndarray, counts: np.ndarray) -> pa.Table:
    return pa.table({"segment": table["segment"], "bucket": table["bucket"], "flags": binary_column(flags.astype(bool), counts)})


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Flags the anchors that more than one document holds."""
    counts, several, inverse = _unpacked(table, bool)
    return _answer(table, ((np.bincount(inverse) > 1)[inverse]) | several, counts)


def _earlier_windows(table: pa.Table) -> pa.Table:
    """Flags the windows that some segment holds in a document with a smaller id than this one does."""
    counts, owners, inverse = _unpacked(table, np.int64)
    least = np.full(inverse.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, inverse, owners)
    return _answer(table, least[inverse] < owners, counts)


def _cut(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(table: pa.Table, flags: pa.Table) -> pa.Table:
        segment = _Segment(table, window)
        words = segment.words
        second = np.array(flags["windows"].to_pylist(), bool)
        at, hashes = segment.candidates(_flags_of(flags.filter(pa.array(~second))))
        found, inverse = np.unique(hashes, return_inverse=True)
        own = segment.doc_ids[segment.doc[at]]
        least = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(least, inverse, own)
        repeated = at[(own > least[inverse]) | _flags_of(flags.filter(pa.array(second)))[inverse]]
        covered = np.zeros(len(segment.doc) + 1, np.int64)
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + window, -1)
        keep = np.cumsum(covered)[:-1] == 0
        # The kept words with one space after each.
        starts, lengths = words.bounds[:-1][keep], np.diff(words.bounds)[keep]
        ends = np.cumsum(lengths + 1)
        text = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
        text[runs(ends - lengths - 1, lengths)] = words.data[runs(starts, lengths)]
        upto = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(keep)))[words.first]]
        kept = [text[a:max(a, b - 1)].tobytes() for a, b in zip(upto[:-1], upto[1:])]
        removed = np.bincount(segment.doc[~keep], minlength=len(kept))
        return pa.table({"doc_id": one_array(table["doc_id"]), "n_words": pa.array(segment.counts.astype(np.int64)),
                         "n_removed": pa.array(removed.astype(np.int64)), "kept_text": pa.array(kept, pa.binary())})

    return cut


def cut_repeats(docs: DataFrame, scratch: Scratch, window: int = WINDOW) -> DataFrame:
    """Cuts every passage of ``window`` words that a document with a smaller doc_id also holds.

    Returns doc_id, n_words, n_removed and kept_text (UTF-8 bytes, one space
    between words) for each row. What counts is the corpus as given, not what
    is left of it. Passages repeated only within one document stay, so do
    those of rows that share a doc_id. A null id sorts after all others; a
    null text has no words. Windows are compared by 64-bit hashes. The result
    reads tables of ``scratch``; clear that when the result is written.
    """
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    segments = scratch.save_grouped(columns.mapInArrow(_segments, "segment string, doc_id bigint, text string"), "segment")
    size = segments.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    by_segment = segments.groupBy("segment")
    anchors = by_segment.applyInArrow(group_work(_send_anchors(window, buckets)), _HASHES)
    anchor_flags = scratch.save(anchors.groupBy("bucket").applyInArrow(group_work(_shared_anchors), _FLAGS))
    windows = by_segment.cogroup(anchor_flags.groupBy("segment")).applyInArrow(pair_work(_send_windows(window, buckets)), _HASHES)
    window_flags = windows.groupBy("bucket").applyInArrow(group_work(_earlier_windows), _FLAGS)
    flags = anchor_flags.withColumn("windows", F.lit(False)).unionByName(window_flags.withColumn("windows", F.lit(True)))
    return by_segment.cogroup(scratch.save(flags).groupBy("segment")).applyInArrow(pair_work(_cut(window)), _RESULT)
