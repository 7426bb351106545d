"""Language identification with a string kernel.

Two texts are alike as far as they share letter sequences of one, two and
three characters, whatever their counts (a blended-spectrum presence kernel).
A bounded set of landmark texts stands for the whole kernel matrix (Nystrom),
and one ridge regression for each language separates it from the rest. A batch
of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.samples import labelled_sample
from tallyline.llm.scratch import bounded_batches
from tallyline.llm.words import text_bytes
from tallyline.llm.workers import batch_work

UNKNOWN = "und"
# Letter sequences are hashed to this many columns.
COLUMNS = 1 << 14
LANDMARKS = 160
RIDGE = 1e-2
# Bounds of the labelled sample that a model is fitted on.
SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 24 * 1024 * 1024
# Texts and bytes that are scored together.
CHUNK_TEXTS = 512
CHUNK_BYTES = 2 * 1024 * 1024


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  # presence of each sequence in each landmark, of length 1
    decisions: np.ndarray  # landmarks x languages


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def presence(column) -> tuple[np.ndarray, np.ndarray]:
    """A row of unit length for each text that marks the letter sequences in it, and whether it has a letter."""
    data, offsets = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    rows = np.zeros((len(column), COLUMNS), np.float32)
    letter = _letters()[points]
    doc = np.repeat(np.arange(len(column)), np.diff(starts))
    # A space stands for whatever is between words, also before the first and after the last.
    padded = np.concatenate((np.where(letter, points, 32), [32, 32])).astype(np.uint64)
    ends = starts[1:][np.diff(starts) > 0] - 1
    code = padded[:-2] * np.uint64(0x9E3779B97F4A7C15)
    for length in (1, 2, 3):
        if length > 1:
            code = code * np.uint64(0xBF58476D1CE4E5B9) + padded[length - 1:len(padded) - 3 + length] + np.uint64(length)
        whole = letter.copy()
        if length > 1:
            whole[ends] = False
        if length == 3:
            whole[ends[ends > 0] - 1] = False
        rows[doc[whole], ((code ^ (code >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(50))[whole].astype(np.int64)] = 1
    return rows / np.maximum(1, np.sqrt(rows.sum(1, keepdims=True))), np.bincount(doc[letter], minlength=len(column)) > 0


def _chunks(column) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a column that bound the size of its presence matrix."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        upto = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHUNK_BYTES, "right"))
        stop = min(max(start + 1, upto), start + CHUNK_TEXTS)
        yield start, column.slice(start, stop - start)
        start = stop


def fit(rows: DataFrame) -> Model:
    """Fits a model on a bounded sample of rows with a text and a label (the language); no rows give a model that knows none."""
    sample = labelled_sample(rows, SAMPLE_ROWS, SAMPLE_BYTES).combine_chunks()
    labels = np.array(sample["label"].to_pylist(), object)
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((0, COLUMNS), np.float32), np.zeros((0, 0), np.float32))
    text = sample["text"].chunk(0)
    # Landmarks in turn from each language; the sample's order is that of a hash.
    turn = np.zeros(len(labels), np.int64)
    for language in languages:
        turn[labels == language] = np.arange((labels == language).sum())
    chosen = np.argsort(turn, kind="stable")[:LANDMARKS]
    landmarks = presence(text.take(pa.array(chosen)))[0]
    kernel = np.concatenate([presence(part)[0] @ landmarks.T for _, part in _chunks(text)]).astype(np.float64)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = np.concatenate([kernel @ root, np.ones((len(kernel), 1))], axis=1)
    wanted = np.where(labels[:, None] == np.array(languages, object)[None, :], 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + RIDGE * len(kernel) ** 0.5 * np.eye(features.shape[1]), features.T @ wanted)
    return Model(languages, landmarks, np.concatenate([root @ solved[:-1], solved[-1:]]).astype(np.float32))


def predict(column, model: Model) -> tuple[list[str], np.ndarray]:
    """The language of each text, and how sure that is, from 0 to 1."""
    names, scores = [], []
    for _, part in _chunks(column):
        rows, has_letter = presence(part)
        if not model.languages:
            has_letter[:] = False
            margins = np.zeros((len(part), 1))
        else:
            margins = rows @ model.landmarks.T @ model.decisions[:-1] + model.decisions[-1]
        best = margins.argmax(1)
        names += [model.languages[k] if known else UNKNOWN for k, known in zip(best, has_letter)]
        scores.append(np.where(has_letter, np.clip((margins.max(1) + 1) / 2, 0, 1), 0).astype(np.float64))
    return names, np.concatenate(scores) if scores else np.zeros(0)


def _predictor(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(source):
        for batch in source:
            names, scores = predict(batch.column(1), sent.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return batches


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The language of each document: doc_id, lang_pred, score.

    A null text or one without letters is ``und`` with score 0. Repeated rows
    each get a row.
    """
    bounded_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(batch_work(_predictor(sent)), "doc_id bigint, lang_pred string, score double"))


def label_documents(docs: DataFrame, model: Model) -> DataFrame:
    """The documents in a language, with all their columns; ``lang`` is the one found.

    Texts without letters go. A model that knows no language leaves ``lang`` as it is.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    bounded_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def batches(source):
        for batch in source:
            names = pa.array(predict(batch.column(text), sent.value)[0], pa.string())
            columns = [names.cast(c.type) if k == lang else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pc.not_equal(names, UNKNOWN))

    return docs.mapInArrow(batch_work(batches), docs.schema)
