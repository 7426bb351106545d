import random

from corpus import documents, mixed_corpus
from pyspark.sql import functions as F

from tallyline.llm import fingerprints as fp


def test_each_document_is_followed_by_the_next_lower_id(spark, monkeypatch):
    monkeypatch.setattr(fp, "RUN_BYTES", 500)
    rng = random.Random(4)
    ids = rng.sample(range(10**9), 80)
    rows = [(i, f"text {i} " * 5) for i in ids]
    found = {r.doc_id: r.next_text for r in fp.with_next(documents(spark, rows).select("doc_id", "text")).collect()}
    order = sorted(ids, reverse=True)
    assert found == {a: f"text {b} " * 5 for a, b in zip(order, order[1:] + order[:1])}


def test_fingerprints_of_equal_edited_and_other_texts(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    rows = []
    for i in range(200):
        text = [rng.choice(words) for _ in range(120)]
        rows.append((i, " ".join(text), " ".join(reversed(text)), " ".join(text[:110] + rng.sample(words, 10)), " ".join(rng.sample(words, 120))))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, same string, edited string, other string")
    terms = fp.lexicon(table)
    assert len(terms) > 1000
    for name in ("text", "same", "edited", "other"):
        table = fp.add_fingerprint(table, name, f"{name}_print", terms)
    same, edited, other = table.select(*[F.avg(fp.likeness("text_print", f"{n}_print")) for n in ("same", "edited", "other")]).first()
    assert same == 1 and edited > 0.6 and other < 0.1


def test_odd_texts(spark):
    docs = documents(spark, mixed_corpus(3)).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    table = fp.add_fingerprint(fp.with_next(docs), "text", "p", fp.lexicon(docs)).select("doc_id", "text", fp.as_text("p").alias("p"), fp.likeness("p", "p").alias("self"))
    found = table.collect()
    assert len(found) == docs.count() and all(r.self == 1 for r in found)
    assert len({(r.text, r.p) for r in found}) == len({r.text for r in found})
    assert fp.with_next(docs.limit(0)).count() == 0


def test_strings_differ_where_hashes_do(spark):
    rows = spark.sql("SELECT array(1L, NULL) AS p UNION ALL SELECT array(65537L, NULL)")
    assert {r[0] for r in rows.select(fp.as_text("p")).collect()} == {"0000000000000001" + "-" * 16, "0000000000010001" + "-" * 16}


def test_other_columns_stay(spark):
    docs = documents(spark, mixed_corpus(3)).select("doc_id", "text", *[F.lit(7).alias(c) for c in ("run", "copy", "hashes", "terms", "own_run", "OWN__top")])
    for table in (fp.add_fingerprint(docs, "text", "p", fp.lexicon(docs)).drop("p"), fp.with_next(docs).select(*docs.columns)):
        assert sorted(map(repr, table.collect())) == sorted(map(repr, docs.collect()))
