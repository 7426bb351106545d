"""Splitting whole columns of text into words at once, and helpers on runs of values."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Letters, digits and everything beyond ASCII; all else separates words.
WORD_BYTES = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
# Everything but ASCII white space.
UNSPACED_BYTES = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))


class Words(NamedTuple):
    """The words of a column of texts, in order."""

    data: np.ndarray  # bytes of all words, without what separates them
    bounds: np.ndarray  # where each word starts in data, and the end of the last
    first: np.ndarray  # number of the first word of each text, and the count of all words


def one_array(column) -> pa.Array:
    """A column as a single array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        return column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; null counts as empty."""
    column = one_array(column)
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column, in_word: np.ndarray, lower: bool) -> Words:
    """Splits every text at the bytes that ``in_word`` excludes."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[starts] = inside[starts]
    places = np.flatnonzero(begins)
    return Words(data[inside], np.append(np.flatnonzero(begins[inside]), inside.sum()).astype(np.int64),
                 np.searchsorted(places, offsets))


def number_words(words: Words) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, and the distinct words in the order of their numbers."""
    column = pa.Array.from_buffers(pa.large_binary(), len(words.bounds) - 1,
                                   [None, pa.py_buffer(words.bounds), pa.py_buffer(np.ascontiguousarray(words.data))])
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def binary_column(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Packs consecutive runs of ``values`` into one binary value each."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def long_array(column) -> np.ndarray:
    """A column of whole numbers; null becomes the largest number, so it sorts last."""
    return pc.fill_null(one_array(column).cast(pa.int64()), np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
