"""Token counts of a corpus under a BPE vocabulary of SentencePiece.

Only words are ever encoded, and each distinct one once: a text is cut wherever
no piece of the vocabulary holds the two neighbouring characters side by side,
as no merge can then reach across. Documents keep how often they hold each
word; the words' counts are joined to that and summed, so the ids of a text
never exist.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tallyline.llm.scratch import Scratch
from tallyline.llm.words import Words, number_words, one_array, text_bytes
from tallyline.llm.workers import batch_work, pair_work

# How SentencePiece writes a space.
SPACE = "▁"

# Text whose documents share the numbers of their words. Even a word that stands everywhere has only a row for each.
SEGMENT_BYTES = 32 * 1024 * 1024

# Rows with a part of a segment's documents, and rows with one of its words.
_PARTS = "segment bigint, docs binary, place int, word string"
_COUNTS = "doc_id bigint, n_bytes bigint, n_tokens bigint"


class Vocabulary(NamedTuple):
    """A vocabulary, and the characters that its pieces hold side by side."""

    model: bytes
    classes: np.ndarray  # by code point: number of a character that has neighbours in a piece, 0 for all others
    joined: np.ndarray  # whether a piece has a character of the first class right before one of the second


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a .model file; it must hold a BPE vocabulary that takes texts as they are."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if model.trainer_spec.model_type != model.trainer_spec.BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{path} is not a BPE vocabulary over unchanged texts")
    rules.add_dummy_prefix = False  # words from within a text must not get another space in front
    pairs = {pair for piece in model.pieces if piece.type in (piece.NORMAL, piece.USER_DEFINED, piece.UNUSED)
             for text in [piece.piece.replace(SPACE, " ")] for pair in zip(text, text[1:])}
    numbers = {c: k for k, c in enumerate(sorted({c for pair in pairs for c in pair}), 1)}
    classes = np.zeros(0x110000, np.uint16)
    classes[[ord(c) for c in numbers]] = list(numbers.values())
    joined = np.zeros((len(numbers) + 1,) * 2, bool)
    for a, b in pairs:
        joined[numbers[a], numbers[b]] = True
    return Vocabulary(model.SerializeToString(), classes, joined)


def split_at_seams(column, vocabulary: Vocabulary) -> Words:
    """The words of each text, which has a space put in front; together they are the whole text."""
    texts = pc.replace_substring(pc.fill_null(one_array(column).cast(pa.large_string()), ""), SPACE, " ")
    empty, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    data, offsets = text_bytes(pc.if_else(pc.equal(texts, empty), texts, pc.binary_join_element_wise(space, texts, empty)))
    if not len(data):
        return Words(data, np.zeros(1, np.int64), np.zeros(len(offsets), np.int64))
    classes = vocabulary.classes[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")]
    begins = np.zeros(len(data), bool)
    characters = np.flatnonzero(data & 0xC0 != 0x80)  # first byte of each
    begins[characters[1:]] = ~vocabulary.joined[classes[:-1], classes[1:]]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    places = np.flatnonzero(begins)
    return Words(data, np.append(places, len(data)), np.searchsorted(places, offsets))


class _Held(NamedTuple):
    """Which words the documents of a batch hold, and how often."""

    batch: pa.RecordBatch
    of_doc: np.ndarray  # number of different words of each document
    words: np.ndarray
    times: np.ndarray
    terms: pa.Array


def _held(batch: pa.RecordBatch, vocabulary: Vocabulary) -> _Held:
    words = split_at_seams(batch.column(2), vocabulary)
    codes, terms = number_words(words)
    kinds = max(1, len(terms))
    held, times = np.unique(np.repeat(np.arange(batch.num_rows), np.diff(words.first)) * kinds + codes, return_counts=True)
    return _Held(batch, np.bincount(held // kinds, minlength=batch.num_rows), held % kinds, times, terms)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int32()))


def _segment_rows(number: int, parts: list[_Held]) -> Iterator[pa.RecordBatch]:
    """The rows of a segment: its documents, compressed, and each of its words once."""
    every = pa.concat_arrays([p.terms for p in parts]).dictionary_encode()
    codes, start = every.indices.to_numpy(), 0
    for part in parts:
        words, doc = codes[start:][part.words], np.repeat(np.arange(len(part.of_doc)), part.of_doc)
        start += len(part.terms)
        order = np.lexsort((words, doc))
        # The steps from word to word are small numbers, which compress well.
        docs = pa.record_batch([part.batch.column(0), part.batch.column(1), _lists(np.diff(words[order], prepend=0), part.of_doc), _lists(part.times[order], part.of_doc)],
                               names=["doc_id", "n_bytes", "steps", "times"])
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(docs)
        yield _rows(1, segment=[number], docs=[out.getvalue().to_pybytes()])
    n = len(every.dictionary)
    yield _rows(n, segment=np.full(n, number), place=np.arange(n), word=every.dictionary.cast(pa.large_string()).cast(pa.string()))


def _rows(n: int, **columns) -> pa.RecordBatch:
    """Rows with the given columns; the others are null."""
    types = {"segment": pa.int64(), "docs": pa.binary(), "place": pa.int32(), "word": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in types.items()], names=list(types))


def _segmenter(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(source):
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in source:
            parts.append(_held(batch, sent.value))
            size += batch.nbytes
            if size >= SEGMENT_BYTES:
                yield from _segment_rows(number, parts)
                number, parts, size = number + 1, [], 0
        if parts:
            yield from _segment_rows(number, parts)

    return batches


def _piece_counter(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the pieces of sorted words; those that are equal come together and are encoded once."""
    def batches(source):
        encode = sentencepiece.SentencePieceProcessor(model_proto=sent.value.model).encode
        for batch in source:
            words = batch.column(2).dictionary_encode()
            pieces = pa.array([len(encode(word)) for word in words.dictionary.to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pieces.take(words.indices)], names=["holder", "place", "pieces"])

    return batches


def _sum_up(parts: pa.Table, words: pa.Table) -> pa.Table:
    """The counts of a segment's documents from those of its words."""
    pieces = np.zeros(words.num_rows, np.int64)
    pieces[words["place"].to_numpy()] = words["pieces"].to_numpy()
    counted = []
    for packed in parts["docs"].to_pylist():
        docs = pa.ipc.open_stream(packed).read_next_batch()
        held = pieces[np.cumsum(docs["steps"].flatten().to_numpy(), dtype=np.int64)] * docs["times"].flatten().to_numpy()
        total = np.append(0, np.cumsum(held))
        counted.append(pa.record_batch([docs["doc_id"], docs["n_bytes"], pa.array(np.diff(total[docs["steps"].offsets.to_numpy()]))], names=["doc_id", "n_bytes", "n_tokens"]))
    return pa.Table.from_batches(counted)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, scratch: Scratch) -> DataFrame:
    """How long each document is: doc_id, n_bytes (UTF-8), n_tokens.

    Marks of the beginning or end are not counted; text that looks like one is
    ordinary text. A null or empty text has no tokens. Repeated rows each get a
    row. The result reads tables of ``scratch``; clear that when it is written.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    text = F.col("text").cast("string")
    columns = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size"), text.alias("text"))
    parts = scratch.save(columns.mapInArrow(batch_work(_segmenter(sent)), _PARTS))
    words = parts.where("word IS NOT NULL").select("segment", "place", "word").repartition("word").sortWithinPartitions("word")
    counted = words.mapInArrow(batch_work(_piece_counter(sent)), "holder bigint, place int, pieces int")
    return parts.where("docs IS NOT NULL").select("segment", "docs").groupBy("segment").cogroup(counted.groupBy("holder")).applyInArrow(pair_work(_sum_up), _COUNTS)
