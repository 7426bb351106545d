"""Near-duplicate documents by SimHash fingerprints compared bit plane by bit plane.

Fingerprints that differ in at most d bits agree on two of d + 2 blocks of
bits, so only fingerprints that share two blocks are compared. The 64
fingerprints of a word lie across it: plane p holds their bits p. One XOR then
tells for 64 fingerprints whether bit p differs, and a carry-save counter adds
that to their distances. Words whose 64 distances all exceed d are given up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components, merge_labels
from tallyline.llm.scratch import Scratch
from tallyline.llm.words import UNSPACED_BYTES, runs, split_words
from tallyline.llm.workers import batch_work, group_work

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Fingerprints on either side of one comparison; larger groups are compared part by part.
PART = 2048
# Fingerprints that one call of the comparison holds.
TASK_ROWS = 60_000
# Words of 64 distances that are counted together.
LANES = 1 << 15
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprints(column, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text: bits that more than half of the hashes of its word shingles have."""
    words = split_words(column, UNSPACED_BYTES, lower=True)
    sizes = np.diff(words.bounds)
    begins = np.cumsum(sizes + 1) - sizes - 1
    spaced = np.full(int(sizes.sum() + len(sizes)), 32, np.uint8)
    spaced[runs(begins, sizes)] = words.data
    text = spaced.tobytes()
    per_doc = np.diff(words.first)
    shingles = np.where(per_doc > 0, np.maximum(per_doc - length + 1, 1), 0)
    first = runs(words.first[:-1], shingles)
    last = np.minimum(first + length, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(begins[first].tolist(), (begins + sizes)[last].tolist())), np.uint64, len(first))
    result = np.zeros(len(per_doc), np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        heads = (np.cumsum(shingles) - shingles)[full]
        half = shingles[full].astype(np.uint64)
        # Two counts of 32 bits each share a sum.
        pair, low = np.uint64(1 << 32 | 1), np.uint64(0xFFFFFFFF)
        for bit in range(32):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & pair, heads)
            for shift, count in ((bit, ones & low), (bit + 32, ones >> np.uint64(32))):
                result[full] |= (count * np.uint64(2) > half).astype(np.uint64) << np.uint64(shift)
    return result


def _fingerprint_batches(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(source):
        for batch in source:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fingerprints(batch.column(1), length).view(np.int64))], names=["doc_id", "fingerprint"])

    return batches


def _block_masks(distance: int) -> list[int]:
    """Signed 64-bit masks that keep two of ``distance + 2`` blocks of a fingerprint."""
    edges = np.linspace(0, 64, distance + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:])]
    return [x - (1 << 64) if x >> 63 else x for x in (a | b for a, b in combinations(blocks, 2))]


def close_pairs(asking: np.ndarray, asking_group: np.ndarray, asked: np.ndarray, asked_group: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of indexes of fingerprints of the same group that differ in at most ``distance`` bits.

    Groups are small whole numbers; ``asked_group`` ascends.
    """
    groups = int(max(asking_group.max(initial=-1), asked_group.max(initial=-1))) + 1
    counts = np.bincount(asked_group, minlength=groups)
    words = -(-counts // 64)
    base = np.cumsum(words) - words
    slot = runs(base * 64, counts)
    member = np.full(int(words.sum()) * 64, -1)
    member[slot] = np.arange(len(asked))
    spread = np.zeros(len(member), np.uint64)
    spread[slot] = asked

    def plane(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits.reshape(-1, 64), axis=1, bitorder="little").view("<u8").ravel()

    empty = plane(member < 0)
    planes = [plane(((spread >> np.uint64(p)) & np.uint64(1)).astype(bool)) for p in range(64)]
    width = max(1, distance.bit_length())
    spare = (1 << width) - 1 - distance  # the counter starts here, so it overflows beyond the distance
    lane_counts = words[asking_group]
    ends = np.cumsum(lane_counts)
    start = 0
    while start < len(asking):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + LANES, "right")))
        who = np.repeat(np.arange(start, stop), lane_counts[start:stop])
        word = runs(base[asking_group[start:stop]], lane_counts[start:stop])
        start = stop
        mine, over = asking[who], empty[word]
        counter = [np.full(len(who), _ALL if spare >> k & 1 else 0, np.uint64) for k in range(width)]
        for p in range(64):
            carry = planes[p][word] ^ (np.uint64(0) - ((mine >> np.uint64(p)) & np.uint64(1)))
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            over = over | carry
            if p % 8 == 7:
                alive = over != _ALL
                if len(alive) and alive.mean() < 0.7:
                    who, word, mine, over = who[alive], word[alive], mine[alive], over[alive]
                    counter = [c[alive] for c in counter]
        near = np.flatnonzero(over != _ALL)
        lane, bit = np.nonzero(np.unpackbits((~over[near]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield who[near[lane]], member[word[near[lane]] * 64 + bit]


def _compare(distance: int) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        prints, part, low, high = (table[c].to_numpy() for c in ("fingerprint", "part", "low", "high"))
        _, group = np.unique(table["comparison"].to_numpy(), return_inverse=True)
        asks, answers = np.flatnonzero(part == low), np.flatnonzero(part == high)
        answers = answers[np.argsort(group[answers], kind="stable")]
        values, node = np.unique(prints, return_inverse=True)
        labels = np.arange(len(values))
        unsigned = prints.view(np.uint64)
        for a, b in close_pairs(unsigned[asks], group[asks], unsigned[answers], group[answers], distance):
            labels = merge_labels(labels, node[asks[a]], node[answers[b]])
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"a": values[linked], "b": values[labels[linked]]})

    return compare


def link_fingerprints(prints: DataFrame, distance: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within ``distance`` bits, directly or through others."""
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_block_masks(distance))]))
    keyed = prints.select("fingerprint", keys.alias("k")).select("fingerprint", "k.*")
    groups = scratch.save(keyed.groupBy("blocks", "key").agg(F.count("*").alias("n")).where("n > 1")
                          .select("blocks", "key", F.ceil(F.col("n") / PART).alias("parts"), "n"))
    rows = groups.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 0
    # Each part of a group meets each other part once.
    met = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high"))))
    compared = (keyed.join(groups, ["blocks", "key"])
                .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")))
                .select("fingerprint", "blocks", "key", "part", met.alias("m"))
                .select("fingerprint", "part", "m.low", "m.high", F.xxhash64("blocks", "key", "m.low", "m.high").alias("comparison"))
                .withColumn("task", F.pmod("comparison", F.lit(1 + rows // TASK_ROWS))))
    return compared.groupBy("task").applyInArrow(group_work(_compare(distance)), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The near-duplicate group of each document: doc_id, fingerprint (64 bits as a bigint), component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and a component is all that links reach; it is named by its smallest
    doc_id. Texts without words, null included, have fingerprint 0. A component
    without any id has a null component_id. Repeated rows each get a row.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    rows = scratch.save(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                        .mapInArrow(batch_work(_fingerprint_batches(length)), "doc_id bigint, fingerprint bigint"))
    prints = scratch.save(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    reached = connected_components(link_fingerprints(prints, distance, scratch), scratch)
    rooted = scratch.save(prints.join(reached, F.col("fingerprint") == F.col("a"), "left")
                          .select("fingerprint", "first_id", F.coalesce("b", "fingerprint").alias("root")))
    least = scratch.save(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    classes = scratch.save(rooted.join(least, "root").select("fingerprint", "component_id"))
    result = scratch.keep(rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id"))
    scratch.clear()
    return result


def keep_one_of_each(docs: DataFrame, length: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, with all its columns.

    Fingerprints come from texts alone, so texts stand in for documents while
    groups are found. Of rows that share a text and an id, one stays.
    """
    scratch = Scratch(docs.sparkSession, "one_of_each")
    text_key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    groups = (near_duplicates(docs.select(text_key.alias("doc_id"), "text"), length, distance)
              .select(F.col("doc_id").alias("text_key"), "component_id").distinct())
    rows = docs.select(text_key.alias("text_key"), id_key.alias("id_key")).groupBy("text_key", "id_key").agg(F.count("*").alias("copies"))
    chosen = scratch.keep(rows.join(groups, "text_key").groupBy("component_id")
                          .agg(F.min(F.struct("id_key", "text_key", "copies")).alias("kept")).select("kept.*"))
    kept = docs.join(chosen, (text_key == chosen["text_key"]) & (id_key == chosen["id_key"]))
    columns = [docs[c] for c in docs.columns]
    repeated = kept.where(chosen["copies"] > 1).select(*columns).dropDuplicates(["doc_id", "text"])
    return kept.where(chosen["copies"] == 1).select(*columns).unionByName(repeated)
