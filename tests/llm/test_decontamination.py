import re
from collections import defaultdict

from corpus import documents, mixed_corpus

from tallyline.llm.decontamination import build_index, drop_leaked, find_leaks, leaked_words, search
from tallyline.llm.scratch import Scratch

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(window, len(p))
            for k in range(len(p) - n + 1 if p else 0):
                for i in range(len(w) - n + 1):
                    if w[i:i + n] == p[k:k + n]:
                        hit.update(range(i, i + n))
                        found.add(str(item))
        out.append((doc_id, len(w), len(hit), tuple(sorted(found))))
    return sorted(out, key=repr)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def test_leaks_match_brute_force(spark):
    docs = mixed_corpus(2)
    texts = [t for _, t in docs if t and len(t.split()) > 30]
    items = [(1, " ".join(texts[0].upper().split()[4:30])), (2, texts[1][10:90]), (12, "word"), (3, None), (4, " ,. "), (5, " ".join(texts[0].split()[4:30])), (5, "absent words only here")]
    found = find_leaks(documents(spark, docs), benchmark(spark, items)).withColumn("n_hit", leaked_words()).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(sorted({m.item for m in r.matches}))) for r in found), key=repr) == expected(docs, items)
    assert any(r.n_hit for r in found)


def test_near_matches_match_brute_force(spark):
    docs, query, within = mixed_corpus(3, 30), "tan mird lula", 9
    scratch = Scratch(spark, "near")
    found = search(build_index(documents(spark, docs), scratch), benchmark(spark, [(1, query)]), window=None, within=within).collect()
    wanted = defaultdict(bool)
    for doc_id, text in docs:
        w = words(text)
        wanted[doc_id] |= any(set(words(query)) <= set(w[i:i + within]) for i in range(len(w)))
    got = defaultdict(bool)
    for r in found:
        got[r.doc_id] |= bool(r.matches)
    assert got == wanted and any(got.values())
    scratch.clear()


def test_leaked_documents_are_dropped_and_others_kept_whole(spark):
    docs = documents(spark, mixed_corpus(4))
    leak = next(r.text for r in docs.collect() if r.text and len(r.text.split()) > 20)
    kept = drop_leaked(docs, benchmark(spark, [(1, leak)]))
    assert kept.columns == docs.columns
    assert sorted(map(repr, kept.collect())) == sorted(repr(r) for r in docs.collect() if not expected([(0, r.text)], [(1, leak)])[0][2])


def test_empty_tables(spark):
    none, some = documents(spark, []), documents(spark, [(1, "a b c")])
    assert find_leaks(none, benchmark(spark, [(1, "a")])).count() == 0
    assert [r.matches for r in find_leaks(some, benchmark(spark, [])).collect()] == [[]]
