"""Toxicity scores from a factorization machine over hashed terms.

Each distinct word of a text is described by hashed pieces: the word itself
and its beginnings. A piece has a weight and a short vector; a word has the
sums of its pieces. The score adds the words' weights and, for each pair of
words, the product of their vectors, so that a pair can count for more than
its words do: an insult beside the mention of a group, say. A piece counts if
its texts are toxic more or less often than all texts, or than a first model
expects of them. So both words of a pair count even if each by itself is in
toxic texts as often as any word: the first model misjudges the texts with both.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.samples import labelled_sample, texts_of_labels
from tallyline.llm.scratch import bounded_batches
from tallyline.llm.words import WORD_BYTES, number_words, one_array, split_words
from tallyline.llm.workers import batch_work

HASH_BITS = 18
FACTORS = 4
# Lengths of word beginnings, in characters; a beginning is shorter than its word.
BEGINNINGS = (4, 5, 6, 7)
PIECES = 1 + len(BEGINNINGS)
# Bounds of the labelled sample that a model is fitted on.
SAMPLE_ROWS = 16_000
SAMPLE_BYTES = 64 * 1024 * 1024
# Texts that are described together while a model is fitted.
SLICE = 1000
EPOCHS = 20
BATCH = 64
RATE = 0.1
DECAY = 1e-4
# Passes over the sample for the first model.
FIRST_EPOCHS = 5
# How far (G-test) the number of toxic texts with a piece must be from the expected one for the piece to count.
LEAST_EVIDENCE = 15.0
# Texts that the first model finds about equally toxic; the share of toxic ones among them is the chance of each.
ALIKE = 500


class Model(NamedTuple):
    bias: float
    weights: np.ndarray  # one row per hashed piece: its weight, then its vector


def _pieces(term: bytes) -> list[int]:
    """Hashed pieces of a word; 0 stands for none."""
    word = term.decode("utf-8", "replace")
    parts = [zlib.crc32(term), *(zlib.crc32(f"{word[:n]}+".encode()) if len(word) > n else None for n in BEGINNINGS)]
    return [0 if p is None else 1 + p % ((1 << HASH_BITS) - 1) for p in parts]


def _described(column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (text, word) of the distinct words of each text, and the pieces of each word."""
    words = split_words(pc.utf8_lower(one_array(column).cast(pa.large_string())), WORD_BYTES, lower=False)
    codes, terms = number_words(words)
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    pairs = np.unique(doc * max(1, len(terms)) + codes)
    pieces = np.array([_pieces(t) for t in terms.to_pylist()], np.int64).reshape(-1, PIECES)
    return pairs // max(1, len(terms)), pairs % max(1, len(terms)), pieces


def _sum_by(keys: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of rows of ``values`` by ascending ``keys``."""
    total = np.zeros((n, values.shape[1]), values.dtype)
    if len(keys):
        heads = np.flatnonzero(np.diff(keys, prepend=-1))
        total[keys[heads]] = np.add.reduceat(values, heads, axis=0)
    return total


def _margins(bias: float, terms: np.ndarray, doc: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The score before the logistic curve and the summed vectors of each text."""
    own = terms[word]
    total = _sum_by(doc, np.concatenate([own, (own[:, 1:] ** 2).sum(1, keepdims=True)], axis=1), n)
    vectors = total[:, 1:-1]
    return bias + total[:, 0] + ((vectors ** 2).sum(1) - total[:, -1]) / 2, vectors


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _slices(texts) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The first text of each part of a column, and what ``_described`` gives for the part; parts bound the memory that describing them takes."""
    return [(start, *(a.astype(np.int32) for a in _described(texts.slice(start, SLICE)))) for start in range(0, len(texts), SLICE)]


def _telling(slices, labels: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Whether clearly more or fewer of the texts with each piece are toxic than the chance of each text lets expect."""
    n, toxic, expected = np.zeros((3, 1 << HASH_BITS))
    for start, doc, word, pieces in slices:
        held = np.unique(np.repeat(doc.astype(np.int64), PIECES) << HASH_BITS | pieces[word].ravel())
        piece, text = held & ((1 << HASH_BITS) - 1), start + (held >> HASH_BITS)
        n += np.bincount(piece, minlength=1 << HASH_BITS)
        toxic += np.bincount(piece, labels[text], 1 << HASH_BITS)
        expected += np.bincount(piece, chance[text], 1 << HASH_BITS)
    # Half a text is the least expected number, or else a single surprise would do.
    part = lambda k, expected: np.where(k > 0, k * np.log(np.maximum(k, 1) / np.maximum(expected, 0.5)), 0)
    return 2 * (part(toxic, expected) + part(n - toxic, n - expected)) >= LEAST_EVIDENCE


def _described_by(slices, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``_described`` gives, of the words with telling pieces only."""
    docs, words, rows, known = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, PIECES), np.int64)], 0
    for start, doc, word, pieces in slices:
        pieces = np.where(telling[pieces], pieces, 0)
        some = pieces.any(1)
        number = np.cumsum(some) - 1 + known
        docs.append(doc[some[word]] + start)
        words.append(number[word[some[word]]])
        rows.append(pieces[some])
        known += int(some.sum())
    return np.concatenate(docs), np.concatenate(words), np.concatenate(rows)


def fit(rows: DataFrame) -> Model:
    """Fits a model on a bounded sample of rows with a text and a label (1 toxic, 0 not); no rows give a model that scores 0."""
    sample = labelled_sample(rows, SAMPLE_ROWS, SAMPLE_BYTES)
    return fit_texts(sample["text"], sample["label"].to_numpy().astype(np.float32))


def fit_texts(texts, labels: np.ndarray) -> Model:
    """Fits a model on a column of texts and their labels."""
    if not len(labels):
        return Model(-30.0, np.zeros((1 << HASH_BITS, 1 + FACTORS), np.float32))
    share = min(max(float(labels.mean()), 1e-6), 1 - 1e-6)
    slices = _slices(texts)
    telling = _telling(slices, labels, np.full(len(labels), share))
    first = _described_by(slices, telling)
    model = _fit_described(*first, labels, FIRST_EPOCHS)
    terms = model.weights[first[2]].sum(1)
    order = np.argsort(_margins(model.bias, terms, *first[:2], len(labels))[0], kind="stable")
    chance = np.zeros(len(labels))
    for alike in np.array_split(order, 1 + len(order) // ALIKE):
        chance[alike] = labels[alike].mean()
    more = _telling(slices, labels, chance) & ~telling
    model = _fit_described(*(_described_by(slices, telling | more) if more.any() else first), labels, EPOCHS)
    model.weights[~(telling | more)] = 0
    return model


def _fit_described(doc: np.ndarray, word: np.ndarray, pieces: np.ndarray, labels: np.ndarray, epochs: int) -> Model:
    """Fits a model on texts as ``_described_by`` gives them."""
    random = np.random.default_rng(7)
    weights = np.zeros((1 << HASH_BITS, 1 + FACTORS), np.float32)
    weights[1:, 1:] = random.normal(0, 0.01, (len(weights) - 1, FACTORS))
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    squares = np.full_like(weights, 1e-3)
    edges = np.searchsorted(doc, np.arange(len(labels) + 1))
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            chosen = order[start:start + BATCH]
            counts = edges[chosen + 1] - edges[chosen]
            at = np.repeat(edges[chosen] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            used, term = np.unique(word[at], return_inverse=True)
            owner = np.repeat(np.arange(len(chosen)), counts)
            parts = pieces[used]
            terms = weights[parts].sum(1)
            margin, vectors = _margins(bias, terms, owner, term, len(chosen))
            error = (_probability(margin) - labels[chosen]).astype(np.float32)
            bias -= 0.01 * float(error.mean())
            slope = np.concatenate([np.ones((len(term), 1), np.float32), vectors[owner] - terms[term][:, 1:]], axis=1) * error[owner][:, None]
            by_term = np.argsort(term, kind="stable")
            slope = _sum_by(term[by_term], slope[by_term], len(used))
            flat = parts.ravel()
            by_piece = np.argsort(flat, kind="stable")
            touched = np.unique(flat)
            step = _sum_by(np.searchsorted(touched, flat[by_piece]), np.repeat(slope, PIECES, axis=0)[by_piece], len(touched))
            step = step / len(chosen) + DECAY * weights[touched]
            squares[touched] += step ** 2
            weights[touched] -= RATE * step / np.sqrt(squares[touched])
            weights[0] = 0
    return Model(bias, weights)


def score_texts(column, model: Model) -> np.ndarray:
    """How likely each text is toxic, from 0 to 1."""
    doc, word, pieces = _described(column)
    terms = model.weights[pieces].sum(1)
    return _probability(_margins(model.bias, terms, doc, word, len(column))[0].astype(np.float64))


def _scorer(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(source):
        for batch in source:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_texts(batch.column(1), sent.value))], names=["doc_id", "score"])

    return batches


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The toxicity of each document: doc_id, score.

    A text without words, null included, has the score of the model's bias.
    Repeated rows each get a row.
    """
    bounded_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(batch_work(_scorer(sent)), "doc_id bigint, score double")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled texts that ``fit`` learns from, a bounded sample; of several labels for an id, the largest counts."""
    marks = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("label"))
    return texts_of_labels(docs, marks, SAMPLE_ROWS, SAMPLE_BYTES)
