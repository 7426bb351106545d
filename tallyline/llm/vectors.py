"""Columns of vectors as matrices of whole numbers, on which sums and products are exact."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.scratch import bounded_batches
from tallyline.llm.words import one_array
from tallyline.llm.workers import batch_work


def whole_components(column, scale: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of a column are usable, and the components of these, each floor(scale * x).

    A vector is usable if neither it nor any of its components is null and all
    components are finite. Usable vectors must have one length and components
    within ``limit``.
    """
    column = one_array(column)
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(column.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    wrong = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
    ends = np.cumsum(lengths)
    usable = column.is_valid().to_numpy(zero_copy_only=False) & (wrong[ends] == wrong[ends - lengths])
    sizes = np.unique(lengths[usable])
    if len(sizes) > 1:
        raise ValueError(f"vectors of different lengths: {sizes.tolist()}")
    whole = np.floor(values[np.repeat(usable, lengths)] * scale)
    if len(whole) and np.abs(whole).max() > limit:
        raise ValueError(f"a component is beyond {limit / scale:g}")
    return usable, whole.reshape(int(usable.sum()), int(sizes[0]) if len(sizes) else 0)


def packed(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as the bytes of 32-bit numbers."""
    width = 4 * matrix.shape[1] if matrix.size else 0
    data = pa.py_buffer(np.ascontiguousarray(matrix, "<i4"))
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(np.arange(len(matrix) + 1, dtype=np.int32) * width), data])


def unpacked(column) -> np.ndarray:
    """The matrix whose rows ``packed`` wrote."""
    column = one_array(column)
    if not len(column):
        return np.zeros((0, 0), np.int64)
    data = np.frombuffer(b"".join(column.to_pylist()), "<i4")
    return data.reshape(len(column), -1).astype(np.int64)


def whole_vectors(rows: DataFrame, vector: str, scale: int, limit: int) -> DataFrame:
    """The rows (their id, label and vector) whose vector is usable, with it as ``components``: vec_id, label, components."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            usable, matrix = whole_components(batch.column(2), scale, limit)
            kept = pa.array(usable)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept), batch.column(1).filter(kept), packed(matrix)], names=["vec_id", "label", "components"])

    bounded_batches(rows.sparkSession)
    work: Callable = batch_work(batches)
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector).mapInArrow(work, "vec_id bigint, label bigint, components binary")
