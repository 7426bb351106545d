"""Compressing vectors to short codes: each part of a vector becomes the index of the nearest entry in that part's codebook.

The nearest entry is found by Orchard's method. Every entry has a list of the
others by distance. The search walks the list of the best entry so far, jumps
to the list of any entry that is better, and ends where the list is more than
twice as far from the entry as the vector is: nothing beyond can be nearer.
All numbers are whole, so codes and codebooks are the same on every run and
any number of machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.scratch import Scratch
from tallyline.llm.vectors import unpacked, whole_vectors
from tallyline.llm.workers import batch_work

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Largest component after scaling; squared distances then fit 64 bits.
LIMIT = 2 ** 28


class Codebook(NamedTuple):
    entries: np.ndarray  # one row each
    others: np.ndarray  # by entry: all other entries, nearest first
    apart: np.ndarray  # their squared distances


def with_neighbours(entries: np.ndarray) -> Codebook:
    """A codebook with each entry's list of the others."""
    apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
    order = np.argsort(apart, axis=1, kind="stable")
    others = order[order != np.arange(len(entries))[:, None]].reshape(len(entries), -1)
    return Codebook(entries, others, np.take_along_axis(apart, others, 1))


def nearest(points: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, of equally near ones the first, and its squared distance."""
    n, last = len(points), book.others.shape[1]
    best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
    far = ((points - book.entries[0]) ** 2).sum(1)
    marked = np.zeros((n, len(book.entries)), bool)
    marked[:, 0] = True
    open_ = np.arange(n if last else 0)
    while len(open_):
        entry, at = best[open_], place[open_]
        near = book.apart[entry, at] <= 4 * far[open_]
        open_, other = open_[near], book.others[entry, at][near]
        place[open_] += 1
        new = ~marked[open_, other]
        rows, other = open_[new], other[new]
        marked[rows, other] = True
        distance = ((points[rows] - book.entries[other]) ** 2).sum(1)
        better = (distance < far[rows]) | (distance == far[rows]) & (other < best[rows])
        rows = rows[better]
        best[rows], far[rows], place[rows] = other[better], distance[better], 0
        open_ = open_[place[open_] < last]
    return best, far


def _coded(matrix: np.ndarray, books: list[Codebook]) -> tuple[np.ndarray, np.ndarray]:
    """The entry of each part of each vector, and its squared distance."""
    found = [nearest(part, book) for part, book in zip(np.split(matrix, len(books), axis=1), books)]
    return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _summer(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each part and entry, the number and the sum of the vectors' parts nearest to it, over all batches of a task."""
    def batches(source):
        books, total = sent.value, None
        for batch in source:
            if not batch.num_rows:
                continue
            matrix = unpacked(batch.column(0))
            if total is None:
                total = np.zeros((len(books), len(books[0].entries), 1 + matrix.shape[1] // len(books)), np.int64)
            codes, _ = _coded(matrix, books)
            for part, own, code in zip(np.split(matrix, len(books), axis=1), total, codes.T):
                np.add.at(own, code, np.concatenate([np.ones((len(part), 1), np.int64), part], axis=1))
        flat = np.zeros(0, np.int64) if total is None else total.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["cell", "total"])

    return batches


def fit(vectors: DataFrame) -> list[Codebook]:
    """The codebooks for the ``components`` of all rows; none if there are no rows.

    Entries start as the parts of the vectors with the smallest ids. Each round
    replaces an entry by the mean, rounded down, of what is nearest to it.
    """
    first = unpacked(vectors.orderBy("vec_id", "components").limit(ENTRIES).select("components").toArrow()["components"])
    if not len(first):
        return []
    if first.shape[1] % PARTS:
        raise ValueError(f"vectors of {first.shape[1]} components have no {PARTS} equal parts")
    spark = vectors.sparkSession
    books = [with_neighbours(part) for part in np.split(first, PARTS, axis=1)]
    for _ in range(ROUNDS):
        sent = spark.sparkContext.broadcast(books)
        sums = vectors.select("components").mapInArrow(batch_work(_summer(sent)), "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros(PARTS * len(first) * (1 + first.shape[1] // PARTS), np.int64)
        total[sums["cell"].to_numpy()] = sums["total"].to_numpy()
        total = total.reshape(PARTS, len(first), -1)
        books = [with_neighbours(np.where(own[:, :1] > 0, own[:, 1:] // np.maximum(own[:, :1], 1), book.entries)) for own, book in zip(total, books)]
    return books


def codebook_digest(books: list[Codebook]) -> str:
    """SHA-256 of all entries' components by part, entry and place, with commas between."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()


def _coder(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(source):
        for batch in source:
            if not batch.num_rows:
                continue
            codes, far = _coded(unpacked(batch.column(2)), sent.value)
            text = codes.astype(np.uint8).tobytes().hex()
            width = 2 * codes.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([text[k:k + width] for k in range(0, len(text), width)], pa.string()), pa.array(far.sum(1))],
                                             names=["vec_id", "label", "code", "error"])

    return batches


def compress(rows: DataFrame, vector: str, scratch: Scratch) -> tuple[DataFrame, list[Codebook]]:
    """Codes of vectors, and the codebooks: vec_id, label, code, error, label_error.

    ``rows`` have the columns vec_id, label and ``vector``; others are ignored.
    Rows without a vector or with a null or non-finite component are left out.
    All others must have one length, a multiple of 8, and components below
    65,536. ``code`` has two hexadecimal digits for each part, ``error`` is the
    squared distance between the vector and what its code stands for, and
    ``label_error`` the sum over all rows of a label; null is a label too.
    Repeated rows each count and each get a row; a null vec_id comes first.
    The result reads tables of ``scratch``; clear that when it is written.
    """
    vectors = scratch.save(whole_vectors(rows, vector, SCALE, LIMIT))
    books = fit(vectors)
    sent = rows.sparkSession.sparkContext.broadcast(books)
    coded = scratch.save(vectors.mapInArrow(batch_work(_coder(sent)), "vec_id bigint, label bigint, code string, error bigint"))
    # Written before the join, so that Spark can split the rows of a label that many share.
    sums = scratch.save(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of"), books
