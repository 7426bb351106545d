"""Finding benchmark passages in a corpus through a positional inverted index.

The index is cut into segments of consecutive documents. A segment lists, for
each of its terms, every position at which it occurs. A search takes the
positions of a passage's rarest term, shifts the other terms' lists by their
places in the passage and intersects them, so it never looks at the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.scratch import Scratch
from tallyline.llm.words import WORD_BYTES, binary_column, number_words, split_words
from tallyline.llm.workers import batch_work, group_work

# Words of a benchmark passage that count as a leak when they stand together in a document.
WINDOW = 10
# Text of one segment of the index.
SEGMENT_BYTES = 12 * 1024 * 1024
# Benchmark text that one search carries to every segment.
BLOCK_BYTES = 4 * 1024 * 1024

_INDEX = "segment string, term binary, positions binary, doc_ids array<bigint>, firsts array<int>"
_FOUND = "segment string, document int, doc_id bigint, n_words bigint, matches array<struct<item:string,first:int,last:int>>"


def _joined(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The batches put together until they reach ``size`` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(_joined(batches, SEGMENT_BYTES)):
        words = split_words(batch.column(1), WORD_BYTES, lower=True)
        codes, terms = number_words(words)
        n = len(terms)
        # One free position after each document keeps passages from running into the next.
        firsts = words.first + np.arange(len(words.first))
        positions = np.arange(len(codes)) + np.repeat(np.arange(len(batch)), np.diff(words.first))
        order = np.argsort(codes, kind="stable")
        counts = np.bincount(codes, minlength=n)
        steps = np.diff(positions[order], prepend=0)
        heads = np.cumsum(counts) - counts
        steps[heads] = positions[order][heads]
        yield pa.RecordBatch.from_arrays([
            pa.array([f"{task}-{number}"] * (n + 1)),
            pa.concat_arrays([terms.cast(pa.binary()), pa.nulls(1, pa.binary())]),
            pa.concat_arrays([binary_column(steps.astype("<u4"), counts), pa.nulls(1, pa.binary())]),
            pa.concat_arrays([pa.nulls(n, pa.list_(pa.int64())), pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64()))]),
            pa.concat_arrays([pa.nulls(n, pa.list_(pa.int32())), pa.array([firsts.tolist()], pa.list_(pa.int32()))]),
        ], names=["segment", "term", "positions", "doc_ids", "firsts"])


def build_index(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Writes the positions of every term of every document.

    One row per segment and term holds the term's positions as steps from one
    to the next; one more row per segment, without a term, lists its documents.
    """
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return scratch.save(columns.mapInArrow(batch_work(_index_batches), _INDEX))


def _member(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.searchsorted(sorted_values, wanted)
    at[at == len(sorted_values)] = 0
    return sorted_values[at] == wanted


def phrase_positions(lists: list[np.ndarray]) -> np.ndarray:
    """Where the terms with these position lists stand one after the other."""
    rarest, *others = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    starts = lists[rarest] - rarest
    for k in others:
        if not len(starts):
            break
        starts = starts[_member(lists[k], starts + k)]
    return starts


def near_positions(lists: list[np.ndarray], within: int) -> tuple[np.ndarray, np.ndarray]:
    """Shortest spans (start, end) from each start that hold all terms in at most ``within`` words."""
    rarest = min(lists, key=len)
    starts = np.unique(np.concatenate(lists))
    after = np.searchsorted(rarest, starts)
    after[after == len(rarest)] = len(rarest) - 1
    starts = starts[(rarest[after] >= starts) & (rarest[after] < starts + within)]
    ends = starts.copy()
    for positions in lists:
        after = np.searchsorted(positions, starts)
        missing = after == len(positions)
        after[missing] = 0
        ends = np.maximum(ends, np.where(missing, np.iinfo(np.int64).max - 1, positions[after]))
    close = ends < starts + within
    return starts[close], ends[close] + 1


def _search_segment(table: pa.Table, phrases: dict[tuple[bytes, ...], list[str]], within: int | None) -> pa.Table:
    terms = table["term"].to_pylist()
    at = terms.index(None)
    segment = table["segment"][0].as_py()
    doc_ids = table["doc_ids"][at].values
    firsts = table["firsts"][at].values.to_numpy()
    steps = table["positions"]
    lists = {term: np.cumsum(np.frombuffer(steps[i].as_buffer(), "<u4").astype(np.int64)) for i, term in enumerate(terms) if term is not None}
    starts, ends, owners = [], [], []
    names: dict[str, int] = {}
    for phrase, items in phrases.items():
        if all(term in lists for term in phrase):
            if within is None:
                found = phrase_positions([lists[term] for term in phrase])
                upto = found + len(phrase)
            else:
                found, upto = near_positions([lists[term] for term in set(phrase)], within)
            if len(found):
                for item in items:
                    starts.append(found)
                    ends.append(upto)
                    owners.append(np.full(len(found), names.setdefault(item, len(names))))
    n = len(doc_ids)
    if starts:
        start, end, owner = map(np.concatenate, (starts, ends, owners))
        doc = np.searchsorted(firsts, start, "right") - 1
        whole = end < firsts[doc + 1]
        start, end, owner, doc = start[whole], end[whole], owner[whole], doc[whole]
        order = np.lexsort((end, start, owner, doc))
        start, end, owner, doc = start[order], end[order], owner[order], doc[order]
        # Windows of an item that touch are one match.
        fresh = np.ones(len(start), bool)
        fresh[1:] = (doc[1:] != doc[:-1]) | (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])
        head = np.flatnonzero(fresh)
        last = np.maximum.reduceat(end, head) if len(head) else end
        doc, owner, start = doc[head], owner[head], start[head]
        base = firsts[doc]
        matches = pa.StructArray.from_arrays(
            [pa.array(list(names), pa.string()).take(pa.array(owner)), pa.array((start - base).astype(np.int32)), pa.array((last - base).astype(np.int32))],
            names=["item", "first", "last"])
        offsets = np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)
    else:
        matches = pa.array([], pa.struct([("item", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))
        offsets = np.zeros(n + 1, np.int32)
    return pa.table({
        "segment": pa.array([segment] * n, pa.string()), "document": pa.array(np.arange(n, dtype=np.int32)), "doc_id": doc_ids,
        "n_words": pa.array(np.diff(firsts).astype(np.int64) - 1), "matches": pa.ListArray.from_arrays(pa.array(offsets), matches),
    })


def _searcher(sent, within: int | None) -> Callable[[pa.Table], pa.Table]:
    return lambda table: _search_segment(table, sent.value, within)


def _passages(items: DataFrame, window: int | None) -> Iterator[dict[tuple[bytes, ...], list[str]]]:
    """The passages of the items in blocks of bounded size, each with the items that hold it."""
    block: dict[tuple[bytes, ...], list[str]] = {}
    size = 0
    for name, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string")).toLocalIterator():
        words = split_words(pa.array([text], pa.string()), WORD_BYTES, lower=True)
        data, bounds = words.data.tobytes(), words.bounds
        terms = tuple(data[a:b] for a, b in zip(bounds[:-1], bounds[1:]))
        length = min(window or len(terms), len(terms))
        for i in range(len(terms) - length + 1 if terms else 0):
            owners = block.setdefault(terms[i:i + length], [])
            if name not in owners:
                owners.append(name)
        size += len(data)
        if size > BLOCK_BYTES:
            yield block
            block, size = {}, 0
    yield block


def search(index: DataFrame, items: DataFrame, window: int | None = WINDOW, within: int | None = None) -> DataFrame:
    """Every place where a passage of an item occurs, one row per indexed document.

    A passage is ``window`` consecutive words of an item, or the whole item if
    it is shorter or ``window`` is None. With ``within``, a passage matches
    where all its words stand, in any order, among that many consecutive words.
    ``matches`` holds the item and the first word and the end (exclusive) of
    each match. Items are searched in blocks of bounded size. Items without
    words match nothing; an item without an id is named ''.
    """
    spark = index.sparkSession
    parts = None
    for phrases in _passages(items, window):
        terms = sorted({term for phrase in phrases for term in phrase})
        wanted = spark.createDataFrame([(bytearray(t),) for t in terms] + [(None,)], "wanted binary")
        sent = spark.sparkContext.broadcast(phrases)
        found = (index.join(F.broadcast(wanted), F.col("term").eqNullSafe(F.col("wanted")), "left_semi")
                 .groupBy("segment").applyInArrow(group_work(_searcher(sent, within)), _FOUND))
        parts = found if parts is None else parts.unionByName(found)
    return parts.groupBy("segment", "document").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("matches")).alias("matches")).drop("segment", "document")


def leaked_words() -> F.Column:
    """How many words of a document lie in at least one match."""
    spans = "array_sort(transform(matches, m -> struct(m.first AS first, m.last AS last)))"
    return F.expr(f"""aggregate({spans}, struct(0L AS n, 0 AS upto),
        (s, m) -> struct(s.n + greatest(0, m.last - greatest(s.upto, m.first)) AS n, greatest(s.upto, m.last) AS upto), s -> s.n)""")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in each document: doc_id, n_words, matches.

    A null or empty text has no words and no match. Repeated rows each get a
    row. An empty benchmark matches nothing; an empty corpus gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "leaks")
    result = scratch.keep(search(build_index(docs, scratch), benchmark))
    scratch.clear()
    return result


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns.

    Whether a document leaks depends on its text alone, so texts stand in for
    documents here; null or repeated ids make no difference.
    """
    key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    texts = docs.select(key.alias("doc_id"), "text")
    leaked = find_leaks(texts, benchmark).where(F.size("matches") > 0).select(F.col("doc_id").alias("leaked_text")).distinct()
    return docs.join(leaked, key == leaked["leaked_text"], "left_anti")
