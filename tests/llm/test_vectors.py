"""Vector codes and hard negatives against plain versions of the same rules."""

import math
import random

import numpy as np

from tallyline.llm import hard_negatives, vector_codes
from tallyline.llm.scratch import Scratch


def vectors(spark, n: int, width: int = 16, labels: int = 3):
    """Made-up vectors with copies, ties, unusable rows and columns that the code might use itself."""
    rng = random.Random(n)
    rows = [(i, [round(rng.gauss(0, 0.4), 2) for _ in range(width)], rng.randrange(labels)) for i in range(n)]
    rows += [(n + i, rows[i // 2][1], i % labels) for i in range(0, n, 3)]
    rows += [rows[0], (9001, None, 1), (9002, [None] + [0.5] * (width - 1), 1), (9003, [math.nan] * width, 1), (9004, [math.inf] * width, 2), (9005, [0.1] * width, None)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id bigint, embedding array<float>, label int, components string, query int")
    # The test computes with the values that the table holds, which are rounded to 32 bits.
    return table.repartition(5), [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]


def usable(rows):
    return [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


def plain_codes(rows):
    whole = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in usable(rows) for label in [-1 if label is None else label])
    size = len(whole[0][1]) // 8
    part = lambda v, p: v[p * size:(p + 1) * size]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[part(v, p) for _, v, _ in whole[:16]] for p in range(8)]
    near = lambda v, p: min(range(len(books[p])), key=lambda k: (far(part(v, p), books[p][k]), k))
    for _ in range(6):
        found = [[near(v, p) for p in range(8)] for _, v, _ in whole]
        for p in range(8):
            for k in range(len(books[p])):
                own = [part(v, p) for (_, v, _), f in zip(whole, found) if f[p] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    rows = [(i, label, "".join(f"{near(v, p):02x}" for p in range(8)), sum(far(part(v, p), books[p][near(v, p)]) for p in range(8))) for i, v, label in whole]
    return [(i, code, error, sum(r[3] for r in rows if r[1] == label)) for i, label, code, error in rows], books


def test_codes_equal_those_of_a_search_through_all_entries(spark):
    for n in (9, 150):
        table, rows = vectors(spark, n)
        scratch = Scratch(spark, "codes")
        codes, books = vector_codes.compress(table, "embedding", scratch)
        expected, plain = plain_codes(rows)
        assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in codes.collect()) == sorted(expected)
        assert [b.entries.tolist() for b in books] == plain
        scratch.clear()


def test_nearest_takes_the_first_of_equally_near_entries():
    entries = np.array([[4, 0], [0, 0], [2, 2], [0, 0], [2, -2]])
    points = np.array([[2, 0], [0, 0], [1, 0], [9, 9]])
    found, far = vector_codes.nearest(points, vector_codes.with_neighbours(entries))
    assert found.tolist() == [0, 1, 1, 2] and far.tolist() == [4, 0, 1, 98]


def test_no_usable_vector_gives_no_codes(spark):
    scratch = Scratch(spark, "codes")
    rows = spark.createDataFrame([(1, None, 1)], "vec_id bigint, embedding array<float>, label int")
    codes, books = vector_codes.compress(rows, "embedding", scratch)
    assert codes.count() == 0 and books == []
    assert hard_negatives.mine(rows, "embedding", "vec_id % 10 = 0", scratch).count() == 0
    scratch.clear()


def test_products_are_exact_for_long_and_large_vectors():
    random_ = np.random.default_rng(3)
    for width, size in ((3, 5), (64, 256), (2500, 1000), (8, 2_000_000)):
        a, b = random_.integers(-size, size, (7, width)), random_.integers(-size, size, (9, width))
        assert (hard_negatives.exact_products(a, b) == a @ b.T).all()
    assert (hard_negatives.exact_products(np.full((1, 64), -256), np.full((1, 64), 256)) == -64 * 256 ** 2).all()


def plain_negatives(rows, step):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in usable(rows) if label is not None]
    result = []
    for anchor, a, label in whole:
        if anchor % step:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in whole if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and -80 * p <= -100 * r[0] <= -100 * p][:5]
            result += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(result)


def test_hard_negatives_equal_those_of_a_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 17)
    for n, step in ((11, 2), (240, 10)):
        table, rows = vectors(spark, n)
        scratch = Scratch(spark, "hard_negatives")
        found = hard_negatives.mine(table, "embedding", f"vec_id % {step} = 0", scratch)
        assert sorted(map(tuple, found.collect())) == plain_negatives(rows, step)
        scratch.clear()
