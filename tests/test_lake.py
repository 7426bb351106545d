"""Lake writes: append, overwrite, the insert-only merge and the refine job."""

import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from builders import bronze, numbered, txn
from tallyline.operators.cleaning import InvalidInput
from tallyline.plans.jobs import Lake, refine
from tallyline.schemas import MERGE_KEYS
from tallyline.sources import lake as lake_io
from tallyline.sources.lake import Layout, append_rows, merge_new_rows, overwrite_table, parts_of_batch, read_table, table_layout


def rows_of(df, cols=("batch_id", "line_no")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def sequential_merge(rows):
    """Brute force: apply batches one at a time in order; a key already stored drops the row."""
    stored, kept = set(), []
    for batch in sorted({r["batch_id"] for r in rows}):
        batch_rows = [r for r in rows if r["batch_id"] == batch]
        new = [r for r in batch_rows if tuple(r[k] or "" for k in MERGE_KEYS) not in stored]
        kept += new
        stored |= {tuple(r[k] or "" for k in MERGE_KEYS) for r in new}
    return sorted((r["batch_id"], r["line_no"]) for r in kept)


def sample_rows():
    # Made-up rows: a repeat within batch 1, a later copy in batch 2, a NULL description and a new key.
    return (numbered([txn(date="2024-01-01", description="x"), txn(date="2024-01-01", description="x"),
                      txn(date="2024-01-02", description=None)], batch_id=1)
            + numbered([txn(date="2024-01-01", description="x"), txn(date="2024-01-03", description="y"),
                        txn(date="2024-01-02", description="")], batch_id=2))


def test_batch_ordered_merge_equals_sequential_merge(spark, scratch):
    rows = sample_rows()
    df = bronze(spark, rows)
    path = os.path.join(scratch, "merged")
    merge_new_rows(df, path, MERGE_KEYS, order_by="batch_id")
    assert rows_of(read_table(spark, path)) == sequential_merge(rows)


def test_merge_twice_equals_merge_once(spark, scratch):
    df = bronze(spark, sample_rows())
    path = os.path.join(scratch, "twice")
    merge_new_rows(df, path, MERGE_KEYS, order_by="batch_id")
    once = rows_of(read_table(spark, path))
    merge_new_rows(df, path, MERGE_KEYS, order_by="batch_id")
    assert rows_of(read_table(spark, path)) == once


def test_append_empty_batch_writes_no_file(spark, scratch):
    path = os.path.join(scratch, "appended")
    df = bronze(spark, sample_rows())
    assert append_rows(df, path)
    files = sorted(os.listdir(path))
    assert not append_rows(df.limit(0), path)
    assert sorted(os.listdir(path)) == files
    assert read_table(spark, path).count() == df.count()


def _jobs(spark, run):
    group = f"counted-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


@pytest.mark.parametrize("parts", [0, 4])
def test_backlog_is_appended_batch_by_batch_without_a_job_for_each(spark, scratch, parts):
    layout = Layout("email", parts) if parts else None
    rows = [txn(batch_id=b, line_no=n, email=f"{n}@example.test") for b in range(1, 31) for n in (1, 1, 2)]
    few, many = (os.path.join(scratch, name) for name in ("few", "many"))
    jobs = _jobs(spark, lambda: append_rows(bronze(spark, rows[:9]), few, layout=layout, order_by="batch_id"))
    assert _jobs(spark, lambda: append_rows(bronze(spark, rows), many, layout=layout, order_by="batch_id")) == jobs
    assert append_rows(bronze(spark, rows[:9]), many, order_by="batch_id")
    assert not append_rows(bronze(spark, []), many, order_by="batch_id")
    stored = read_table(spark, many)
    assert rows_of(stored) == sorted((r["batch_id"], r["line_no"]) for r in rows + rows[:9])
    assert table_layout(spark, many) == layout
    batches_of_files = stored.groupBy(F.input_file_name()).agg(F.count_distinct("batch_id").alias("n"))
    assert {r.n for r in batches_of_files.collect()} == {1}
    assert sorted(os.listdir(scratch)) == ["few", "many"]


def test_backlog_is_appended_in_order_of_batch_numbers(spark, scratch, monkeypatch):
    moved = []
    monkeypatch.setattr(lake_io, "_move", lambda _spark, _old, new: moved.append(int(re.search(r"batch-(\d+)-", new).group(1))))
    append_rows(bronze(spark, [txn(batch_id=b) for b in (10, 9, 2, 100)]), os.path.join(scratch, "ordered"), order_by="batch_id")
    assert moved == [2, 9, 10, 100]


def test_backlog_merged_in_turn_equals_sequential_merge(spark, scratch):
    rows = sample_rows() + numbered([txn(date="2024-01-03", description="y"), txn(date="2024-01-04")], batch_id=3)
    path = os.path.join(scratch, "in-turn")
    for backlog in (rows[:3], rows[3:], rows[-2:]):
        merge_new_rows(bronze(spark, backlog), path, MERGE_KEYS, order_by="batch_id", in_turn=True)
    assert rows_of(read_table(spark, path)) == sequential_merge(rows)


def test_overwrite_replaces_data_and_schema(spark, scratch):
    path = os.path.join(scratch, "over")
    overwrite_table(spark.range(3).withColumn("extra", F.lit("x")), path)
    df = bronze(spark, sample_rows())
    overwrite_table(df, path)
    back = read_table(spark, path)
    assert back.columns == df.columns and back.count() == df.count()


def test_refine_fills_nulls_and_registers_pending(spark, scratch):
    rows = numbered([txn(email="a@example.test", request_id="R1", description="d1", amount=None),
                     txn(email="b@example.test", request_id="R2", description=None)])
    lake = Lake(os.path.join(scratch, "lake"))
    refine(bronze(spark, rows), lake)
    silver = {r["email"]: r for r in read_table(spark, lake.silver).collect()}
    assert silver["a@example.test"]["amount"] == 0.0
    assert silver["b@example.test"]["description"] == ""
    ledger = sorted((r["email"], r["status"]) for r in lake.read(spark, "application_status").collect())
    assert ledger == [("a@example.test", "PENDING"), ("b@example.test", "PENDING")]
    refine(bronze(spark, rows), lake)
    assert read_table(spark, lake.silver).count() == 2
    assert lake.read(spark, "application_status").count() == 2


def test_refine_keeps_recorded_statuses(spark, scratch):
    rows = numbered([txn(email="a@example.test", request_id="R1", description="d1")])
    seed = spark.createDataFrame([("a@example.test", "R1", "SCORED", None)], "email string, request_id string, status string, updated_at timestamp_ntz")
    lake = Lake(os.path.join(scratch, "lake2"))
    refine(bronze(spark, rows), lake, ledger_seed=seed)
    assert [r["status"] for r in lake.read(spark, "application_status").collect()] == ["SCORED"]


def test_refine_without_request_id_fails_and_writes_nothing(spark, scratch):
    df = bronze(spark, numbered([txn()])).drop("request_id")
    lake = Lake(os.path.join(scratch, "lake3"))
    with pytest.raises(InvalidInput):
        refine(df, lake)
    assert not os.path.exists(lake.silver)


def test_merge_reads_only_the_parts_of_its_batch(spark, scratch):
    path = os.path.join(scratch, "parts")
    people = [numbered([txn(email=f"p{k}@example.test", description=d) for k in range(40) for d in ("x", None)], batch_id=1),
              numbered([txn(email=e, description=d) for e in ("p3@example.test", "new@example.test", None) for d in ("x", "y")], batch_id=2)]
    for batch in people + people:
        merge_new_rows(bronze(spark, batch), path, MERGE_KEYS, parts=16)
    table = read_table(spark, path)
    assert table_layout(spark, path) == ("email", 16) and table.columns == bronze(spark, people[0]).columns
    assert rows_of(table) == sequential_merge(people[0] + people[1])

    few = parts_of_batch(bronze(spark, people[1]), path, MERGE_KEYS)
    assert 0 < few.select("email_part").distinct().count() <= 3 < len(os.listdir(path))
    scan = few._jdf.queryExecution().executedPlan().toString()
    assert "email_part" in scan.split("PartitionFilters: [")[1].split("]")[0]
    # A merge on other columns has to read everything.
    assert parts_of_batch(bronze(spark, people[1]), path, ["date"]).count() == table.count()


@pytest.mark.parametrize("parts", [0, 4])
def test_columns_added_and_left_out(spark, scratch, parts):
    path = os.path.join(scratch, f"columns{parts}")
    rows = [("id long, a string", [(1, "x")]), ("id long, a string, b double", [(2, "y", 0.5)]), ("id long, c string", [(3, "z")]), ("id long, a string", [(4, "w")])]
    for schema, values in rows:
        merge_new_rows(spark.createDataFrame(values, schema), path, ["id"], parts=parts)
    append_rows(spark.createDataFrame([(5, "v")], "id long, a string"), path)
    table = read_table(spark, path)
    assert table.columns == ["id", "a", "b", "c"]
    assert sorted(map(tuple, table.collect())) == [(1, "x", None, None), (2, "y", 0.5, None), (3, None, None, "z"), (4, "w", None, None), (5, "v", None, None)]


def test_a_table_can_replace_itself(spark, scratch):
    path = os.path.join(scratch, "itself")
    merge_new_rows(spark.range(10), path, ["id"], parts=3)
    overwrite_table(read_table(spark, path).where("id < 4"), path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == [0, 1, 2, 3]
    assert table_layout(spark, path) is None


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_one_batch_are_not_shuffled(spark):
    rows = bronze(spark, numbered([txn(description=str(d)) for d in range(50)]) + numbered([txn(description=str(d)) for d in range(48, 60)], batch_id=2))
    kept = lake_io.first_batch_rows(rows, MERGE_KEYS, "batch_id")
    assert sorted((r.batch_id, int(r.description)) for r in kept.collect()) == [(1, d) for d in range(50)] + [(2, d) for d in range(50, 60)]
    _, once = lake_io._rows_landed_again(rows, MERGE_KEYS, "batch_id")
    assert once.count() == 58 and "hashpartitioning" not in _plan(once)


@pytest.mark.parametrize("few", [0, 1000])
def test_merge_finds_new_rows_however_many_are_stored(spark, monkeypatch, few):
    monkeypatch.setattr(lake_io, "FEW_KEYS", few)
    stored_rows = bronze(spark, numbered([txn(description="a"), txn(description="b"), txn(description=None)]))
    batch = bronze(spark, numbered([txn(description="b"), txn(description="c"), txn(description="c"), txn(description=None)], batch_id=2))
    found = lambda null_as_empty: sorted(str(r.description) for r in lake_io.new_rows(batch, stored_rows, MERGE_KEYS, null_as_empty).collect())
    assert found(True) == ["c", "c"]
    assert found(False) == ["None", "c", "c"]


def test_a_small_batch_is_merged_by_few_jobs(spark, scratch):
    rows = sample_rows() + numbered([txn(date="2024-01-03", description="y"), txn(date="2024-01-04")], batch_id=3)
    jobs = {}
    for few in (False, True):
        path = os.path.join(scratch, f"few-{few}")
        merge_new_rows(bronze(spark, rows[:3]), path, MERGE_KEYS)
        jobs[few] = sum(_jobs(spark, lambda: merge_new_rows(bronze(spark, batch), path, MERGE_KEYS, few=few)) for batch in (rows[3:6], rows[6:], rows[3:6]))
        assert rows_of(read_table(spark, path)) == sequential_merge(rows)
    assert jobs[True] < 0.7 * jobs[False]


def test_stored_keys_are_compared_by_digest(spark, monkeypatch):
    """However long keys are, only 16 bytes of each are moved; keys with the same letters in other places differ."""
    written = []
    monkeypatch.setattr(lake_io, "stored", lambda df, purpose: written.append(df) or df)
    key = "a string, b string, at timestamp"
    known = spark.sql("SELECT * FROM VALUES ('ab', 'c', TIMESTAMP '2024-01-01 00:00:00.000001'), ('', NULL, NULL)").toDF("a", "b", "at").to(spark.createDataFrame([], key).schema)
    batch = spark.sql("""SELECT * FROM VALUES ('ab', 'c', TIMESTAMP '2024-01-01 00:00:00.000001'), ('a', 'bc', TIMESTAMP '2024-01-01 00:00:00.000001'),
        ('ab', 'c', TIMESTAMP '2024-01-01 00:00:00.000002'), ('', NULL, NULL)""").toDF("a", "b", "at")
    found = lake_io.new_rows(batch, known, ["a", "b", "at"])
    assert sorted((r.a, r.b, r["at"] and r["at"].microsecond) for r in found.collect()) == [("", None, None), ("a", "bc", 1), ("ab", "c", 2)]
    assert [kind for df in written for _, kind in df.dtypes] == ["binary", "boolean"]
    assert {len(r._digest) for r in written[0].collect() if r._digest} == {16}
