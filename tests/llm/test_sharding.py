import os
from collections import defaultdict

from corpus import documents, mixed_corpus
from pyspark.sql import functions as F

from tallyline.llm import sharding
from tallyline.llm.sharding import assign_shards, write_shards


def test_shards_fit_and_only_split_where_needed(spark):
    rows = mixed_corpus(6, 150) + [(5000, "x" * 9000)] + [(77, "same text " * 20)] * 50
    limit = 4000
    placed = assign_shards(documents(spark, rows), limit).collect()
    assert sorted((repr(r.doc_id), r.n_bytes) for r in placed) == sorted((repr(i), len((t or "").encode())) for i, t in rows)
    size, docs = defaultdict(int), defaultdict(int)
    for r in placed:
        size[r.shard] += r.n_bytes
        docs[r.shard] += 1
    assert all(size[r.shard] == r.shard_bytes and docs[r.shard] == r.shard_docs for r in placed)
    assert all(size[s] <= limit or docs[s] == 1 for s in size)
    assert not any(a != b and a.startswith(b) for a in size for b in size)
    for shard in size:  # the bucket that a shard was split from held too much
        if shard:
            assert sum(n for s, n in size.items() if s.startswith(shard[:-1])) > limit


def test_one_shard_and_no_documents(spark):
    assert {r.shard for r in assign_shards(documents(spark, mixed_corpus(6))).collect()} == {""}
    assert assign_shards(documents(spark, [])).count() == 0


def test_documents_are_written_by_shard(spark, scratch):
    docs = documents(spark, mixed_corpus(6, 150))
    written = write_shards(docs, f"{scratch}/corpus", 4000)
    assert sorted(map(repr, written.select(*docs.columns).collect())) == sorted(map(repr, docs.collect()))
    folders = {name.removeprefix("shard_folder=b") for name in os.listdir(f"{scratch}/corpus") if name.startswith("shard_folder=")}
    assert len(folders) > 1 and folders == {r.shard for r in written.select("shard").distinct().collect()}
    sizes = written.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n"), F.count("*").alias("docs"), F.max("shard_bytes").alias("said")).collect()
    assert all((r.n or 0) == r.said and (r.said <= 4000 or r.docs == 1) for r in sizes)


def test_many_passes_and_clashing_columns(spark, scratch, monkeypatch):
    monkeypatch.setattr(sharding, "STEP", 2)
    docs = documents(spark, mixed_corpus(6, 150)).withColumns({"shard": F.lit("theirs"), "Shard_Docs": F.lit(1), "found0": F.lit(2), "bits": F.lit(3)})
    written = write_shards(docs, f"{scratch}/corpus", 3000)
    kept = [c for c in docs.columns if c not in ("shard", "Shard_Docs")]
    assert written.columns == [*kept, "shard", "shard_bytes", "shard_docs"]
    assert sorted(map(repr, written.select(*kept).collect())) == sorted(map(repr, docs.select(*kept).collect()))
    assert written.where("length(shard) > 2").count() and written.where("shard_bytes > 3000 AND shard_docs > 1").count() == 0
