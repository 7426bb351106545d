import random
import re

import numpy as np
import pytest
import xxhash
from corpus import documents, mixed_corpus

from tallyline.llm import simhash
from tallyline.llm.components import connected_components
from tallyline.llm.scratch import Scratch


def fingerprint(text, length=3):
    w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i:i + length]) for i in range(max(1, len(w) - length + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=3):
    """Smallest index reachable over links between prints that differ in few bits."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("distance", [3, 8])
def test_groups_match_brute_force(spark, distance):
    rows = mixed_corpus(7, 70)
    found = simhash.near_duplicates(documents(spark, rows), distance=distance).collect()
    prints = [fingerprint(t) for _, t in rows]
    label = components(prints, distance)
    least = {}
    for (doc_id, _), k in zip(rows, label):
        if doc_id is not None:
            least[k] = min(doc_id, least.get(k, doc_id))
    wanted = sorted(((i, p, least.get(k)) for (i, _), p, k in zip(rows, prints, label)), key=repr)
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found), key=repr) == wanted


def test_links_of_many_close_fingerprints(spark, monkeypatch):
    """A crowd around one fingerprint, compared in many parts, and a long chain."""
    monkeypatch.setattr(simhash, "PART", 16)
    monkeypatch.setattr(simhash, "TASK_ROWS", 200)
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    crowd = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)}
    chain = [rng.getrandbits(64)]
    for k in range(40):
        chain.append(chain[-1] ^ (0b111 << (k % 21 * 3)))
    prints = sorted(crowd | set(chain) | {rng.getrandbits(64) for _ in range(100)})
    scratch = Scratch(spark, "links")
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), 3, scratch)
    root = {r.a: r.b for r in connected_components(links, scratch).collect()}
    scratch.clear()
    groups = {}
    for p, k in zip(signed, components(prints)):
        groups.setdefault(k, set()).add(root.get(p, p))
    assert all(len(roots) == 1 for roots in groups.values())
    assert len({min(roots) for roots in groups.values()}) == len(groups)


def test_one_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark, mixed_corpus(8, 50))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    rows = docs.collect()
    label = components([fingerprint(r.text) for r in rows])
    best = {}
    for r, k in zip(rows, label):
        rank = (1 << 63) if r.doc_id is None else r.doc_id
        best[k] = min(rank, best.get(k, rank))
    assert sorted((1 << 63) if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted(best.values())


def test_empty_corpus(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    assert simhash.keep_one_of_each(documents(spark, [])).count() == 0
