import hashlib

import pyarrow.fs as pafs
import zstandard

from pyspark.sql import functions as F

from tallyline.llm import archives

PAGES = [(3, "http://a/", "<p>" + "x" * 200), (1, "http://b/ c\n", "<p>" + "x" * 200), (2, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""),
         (7, "u", "é" * 50), (8, "u", "é" * 50), (9, "u", "é" * 49 + "a"), (1, "again", "<p>" + "x" * 200), (None, "u", "y" * 120), (10, "u", "big" * 900_000)]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "z") for r in rows], "page_id bigint, url string, html string, first string")


def expected():
    rows = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        same = [p for p, _, h in PAGES if (h or "").encode() == payload and p is not None]
        first = min(same, default=page_id) if len(payload) >= 100 else page_id
        rows.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response" if first == page_id else "revisit", None if first == page_id else first))
    return sorted(rows, key=repr)


def test_round_trip(spark):
    index = archives.write_archives(pages(spark), archives.archive_folder(spark), "2024-01-01T00:00:00Z")
    found = archives.read_records(index)
    assert sorted(map(tuple, found.drop("payload").collect()), key=repr) == expected()
    texts = {r.page_id: r.payload.decode() for r in found.where("record_type = 'response'").collect()}
    assert texts[10] == "big" * 900_000 and texts[5] == ""
    assert [r.payload.decode() for r in archives.read_records(index.where("page_id = 7")).collect()] == ["é" * 50]


def test_files_are_plain_zstandard(spark):
    index = archives.write_archives(pages(spark), archives.archive_folder(spark), "2024-01-01T00:00:00Z")
    records = 0
    for (name,) in index.select("file").distinct().collect():
        system, path = archives._local(name)
        with system.open_input_stream(path, compression=None) as file:
            records += zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read().count(b"WARC/1.1\r\n")
    assert isinstance(system, pafs.FileSystem) and records == len(PAGES)


def test_no_pages(spark):
    assert archives.read_records(archives.write_archives(pages(spark, []), archives.archive_folder(spark), "2024-01-01T00:00:00Z")).count() == 0


def test_many_frames_are_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(archives, "FRAME_BYTES", 2000)
    pages = spark.range(400).selectExpr("id AS page_id", "'http://x.test/' AS url", "repeat(CAST(id AS STRING), 100) AS html")
    index = archives.write_archives(pages, archives.archive_folder(spark), "2024-01-01T00:00:00Z")
    read = archives.read_records(index).select("page_id", F.spark_partition_id().alias("task"))
    assert read.select("task").distinct().count() > 4 and read.select("page_id").distinct().count() == 400
