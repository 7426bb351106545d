"""Connected components of links that are too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.scratch import Scratch


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (smallest member of each set) after joining the sets of ``a[i]`` and ``b[i]``."""
    while True:
        first, second = labels[a], labels[b]
        apart = first != second
        if not apart.any():
            return labels
        a, b, first, second = a[apart], b[apart], first[apart], second[apart]
        np.minimum.at(labels, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(further := labels[labels], labels):
            labels = further


def _toward_least(scratch: Scratch, links: DataFrame, include_self: bool) -> DataFrame:
    """Links each neighbour of a node (column a) to the least of them."""
    least = scratch.save(links.groupBy("a").agg(F.min("b").alias("least")))
    moved = links.join(least.withColumnRenamed("a", "of"), F.col("a") == F.col("of"))
    if include_self:
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """For links between whole numbers (columns a, b): each linked number ``a`` and the least number ``b`` it can reach.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its least neighbour, then its smaller ones. The number of
    links never grows and the rounds grow with the logarithm of the longest
    chain. The least number of a component has no row of its own.
    """
    links = scratch.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = scratch.save(_toward_least(scratch, both, include_self=False).where("a <> b").distinct())
        links = scratch.save(_toward_least(scratch, large, include_self=True).where("a <> b").distinct())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
