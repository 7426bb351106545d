import re

import pytest
from corpus import documents, mixed_corpus

from tallyline.llm import repeats
from tallyline.llm.scratch import Scratch


def cut(spark, rows, window=13):
    scratch = Scratch(spark, "repeats")
    found = repeats.cut_repeats(documents(spark, rows), scratch, window).collect()
    scratch.clear()
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text.decode()) for r in found), key=repr)


def expected(rows, window):
    last = 1 << 63
    split = [(last if i is None else i, re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in rows]
    first = {}
    for i, w in split:
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(i, first.get(key, last))
    out = []
    for (i, w), (doc_id, _) in zip(split, rows):
        gone = {p for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for p in range(k, k + window)}
        out.append((doc_id, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [5, 13, 30])
def test_cut_matches_brute_force(spark, window, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2000)
    rows = mixed_corpus(5, 80)
    found = cut(spark, rows, window)
    assert found == expected(rows, window)
    assert sum(r[2] for r in found) > 0


def test_covers_hold_every_difference():
    for period, residues in repeats.COVERS.items():
        assert {(a - b) % period for a in residues for b in residues} == set(range(period))


def test_empty_corpus(spark):
    assert cut(spark, []) == []
