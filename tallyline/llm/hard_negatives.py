"""Mining hard negatives: for a query and something that belongs to it, the rows that score nearly as high but do not belong.

Scores are exact inner products of whole numbers, computed by fast products of
32-bit floats: each matrix is reduced modulo several small primes, the products
of the remainders stay within what such floats hold exactly, and the Chinese
remainder theorem gives the signed score.

All queries meet all rows, in blocks. A strip of rows stays in the memory of a
task while the blocks of queries pass by; what each strip finds best is then
ranked by a window over the strips.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.scratch import Scratch
from tallyline.llm.vectors import unpacked, whole_vectors
from tallyline.llm.workers import batch_work

SCALE = 256
LIMIT = 2 ** 31 - 1
POSITIVES = 5
NEGATIVES = 5
# Least score of a negative, in percent of the positive's.
LEAST_PERCENT = 80
# Seven primes tell scores of up to 2^53 apart. Products of remainders, at most half a prime each, add up exactly in
# 32-bit floats over 1,024 components.
PRIMES = (251, 241, 239, 233, 229, 227, 223)
EXACT_COMPONENTS = 1024
# Rows or queries that are multiplied at once.
TILE_ROWS = 2048
# Components, as 32-bit numbers, that a task holds while the queries pass by.
STRIP_BYTES = 64 * 1024 * 1024

_FOUND = "query bigint, anchor_id bigint, slot int, score bigint, vec_id bigint"


def remainders(matrix: np.ndarray, prime: int) -> np.ndarray:
    """A matrix modulo a prime, as floats around zero."""
    half = prime // 2
    return ((matrix + half) % prime - half).astype(np.float32)


def _length(matrix: np.ndarray) -> float:
    return float(np.sqrt((matrix.astype(np.float64) ** 2).sum(1).max(initial=0)))


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``left`` with each row of ``right``."""
    bound, primes, reach = 1.001 * _length(left) * _length(right) + 1, [], 1
    for prime in PRIMES:
        if reach <= 2 * bound:
            primes.append(prime)
            reach *= prime
    if reach <= 2 * bound:
        raise ValueError("scores are too large")
    digits: list[np.ndarray] = []
    for k, prime in enumerate(primes):
        a, b = remainders(left, prime), remainders(right, prime)
        rest = np.zeros((len(left), len(right)), np.int32)
        for start in range(0, left.shape[1], EXACT_COMPONENTS):
            rest += (a[:, start:start + EXACT_COMPONENTS] @ b[:, start:start + EXACT_COMPONENTS].T).astype(np.int32) % prime
        # Digits of the score in the mixed base of the primes so far, each around zero: so is the score they make.
        for earlier, digit in zip(primes[:k], digits):
            rest = (rest - digit) * pow(earlier, -1, prime) % prime
        digits.append((rest + prime // 2) % prime - prime // 2)
    score = digits[-1].astype(np.int64)
    for prime, digit in zip(reversed(primes[:-1]), reversed(digits[:-1])):
        score = score * prime + digit
    return score


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs rows into blocks of a bounded number; ``deal`` numbers them so that they can be spread evenly."""
    task, part = TaskContext.get().partitionId(), 0
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_ROWS):
            tile = pa.Table.from_batches([batch.slice(start, TILE_ROWS)]).combine_chunks().to_batches()[0]
            with pa.BufferOutputStream() as out:
                with pa.ipc.new_stream(out, tile.schema) as stream:
                    stream.write_batch(tile)
                yield pa.RecordBatch.from_arrays([pa.array([task + part], pa.int32()), pa.array([out.getvalue().to_pybytes()], pa.binary())], names=["deal", "rows"])
            part += 1


class _Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    table: pa.Table


def _unpacked(data: bytes) -> _Block:
    table = pa.ipc.open_stream(data).read_all()
    return _Block(table["vec_id"].to_numpy(), table["label"].to_numpy(), unpacked(table["components"]), table)


def _first(found: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` rows (query, score, id) of each query, highest scores first, then smallest ids; and the place of each."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
    return found[place < count], place[place < count]


def _best(queries: _Block, strip: list[_Block], same: bool, count: int) -> Iterator[pa.RecordBatch]:
    """For each query and each of its windows of scores, the first rows of a strip that have the same label, or another."""
    low, high = (np.stack(queries.table[c].to_numpy()) for c in ("low", "high"))
    found = [np.zeros((0, 3), np.int64)] * low.shape[1]
    for tile in strip:
        scores = exact_products(queries.matrix, tile.matrix)
        fits = ((queries.labels[:, None] == tile.labels) == same) & (queries.ids[:, None] != tile.ids)
        for slot, earlier in enumerate(found):
            query, row = np.nonzero(fits & (scores >= low[:, slot, None]) & (scores <= high[:, slot, None]))
            found[slot], place = _first(np.concatenate([earlier, np.stack([query, scores[query, row], tile.ids[row]], 1)]), count)
            # Whoever has enough rows only needs those that are no worse.
            last = found[slot][place == count - 1]
            low[last[:, 0], slot] = last[:, 1]
    number = queries.table["query"].to_numpy()
    for slot, rows in enumerate(found):
        columns = number[rows[:, 0]], queries.ids[rows[:, 0]], np.full(len(rows), slot), rows[:, 1], rows[:, 2]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k == 2 else pa.int64()) for k, c in enumerate(columns)], names=[c.split()[0] for c in _FOUND.split(", ")])


def _searcher(same: bool, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Holds the blocks of a strip, which come first, and compares each block of queries with them."""
    def batches(source):
        current, strip = None, []
        for batch in source:
            for number, queries, data in zip(*(c.to_pylist() for c in batch.columns)):
                if number != current:
                    current, strip = number, []
                if queries:
                    yield from _best(_unpacked(data), strip, same, count)
                else:
                    strip.append(_unpacked(data))

    return batches


def _search(rows: DataFrame, strips: int, queries: DataFrame, same: bool, count: int) -> DataFrame:
    """The first rows for each query and window: query, anchor_id, slot, score, vec_id, rank."""
    pack = batch_work(_packed)
    every = F.explode(F.sequence(F.lit(0), F.lit(strips - 1)))
    asked = queries.mapInArrow(pack, "deal int, rows binary").select(every.alias("strip"), F.lit(True).alias("queries"), "rows")
    both = rows.select((F.col("deal") % strips).alias("strip"), F.lit(False).alias("queries"), "rows").union(asked)
    found = both.repartition(strips, "strip").sortWithinPartitions("strip", "queries").mapInArrow(batch_work(_searcher(same, count)), _FOUND)
    order = Window.partitionBy("query", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, vector: str, is_query: str, scratch: Scratch) -> DataFrame:
    """Hard negatives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``rows`` have the columns vec_id, label and ``vector``; others are ignored.
    Rows without an id, label or vector, or with a null or non-finite component,
    take no part. ``is_query`` is a condition on vec_id; the rows that meet it
    are the anchors. Higher scores come first, then smaller ids.

    An anchor's positives are the first 5 rows of its label with another id. For
    each, the result has the first 5 rows of other labels that score at most as
    high as the positive and at least 80 % of it; an anchor or positive without
    any has no row. Repeated rows each count. The result reads tables of
    ``scratch``; clear that when it is written.
    """
    spark = rows.sparkSession
    usable = whole_vectors(rows.where("vec_id IS NOT NULL AND label IS NOT NULL"), vector, SCALE, LIMIT)
    vectors = scratch.save(usable.withColumn("query", F.when(F.expr(is_query), F.monotonically_increasing_id())))
    size = vectors.agg(F.sum(F.octet_length("components").cast("long"))).first()[0] or 0
    strips = max(1 + size // STRIP_BYTES, spark.sparkContext.defaultParallelism)
    blocks = scratch.save(vectors.select("vec_id", "label", "components").mapInArrow(batch_work(_packed), "deal int, rows binary"))
    anchors = vectors.where("query IS NOT NULL")

    all_scores = [F.array(F.lit(edge).cast("long")).alias(name) for name, edge in (("low", -2 ** 62), ("high", 2 ** 62))]
    positives = scratch.save(_search(blocks, strips, anchors.select("*", *all_scores), True, POSITIVES)
                             .select("query", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # An anchor with fewer positives has empty windows in the places of the others.
    of_slot = [F.max(F.when(F.col("slot") == k, F.col("positive_score"))) for k in range(POSITIVES)]
    highest = positives.groupBy("query").agg(F.array(*of_slot).alias("scores"))
    windows = highest.select("query", F.expr(f"transform(scores, s -> coalesce(({LEAST_PERCENT} * s + 99) DIV 100, 1L))").alias("low"),
                             F.expr("transform(scores, s -> coalesce(s, 0L))").alias("high"))
    negatives = _search(blocks, strips, anchors.join(windows, "query"), False, NEGATIVES)
    return negatives.join(positives, ["query", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
