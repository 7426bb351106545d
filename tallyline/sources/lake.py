"""Lake tables: append, overwrite and the insert-only merge.

Tables are folders of files in a format Spark writes natively (Parquet by
default). Without a transactional table format the merge is an anti-join
against the stored keys followed by an append, which assumes one writer per
table. Every write is a plain Spark job, so a lost executor only re-runs its
tasks; a job that dies mid-append is repaired by rerunning it, because the
merge never inserts a key that is already stored.

A table may be laid out in parts by a hash of one of its columns. Its folders
then say so (``email_part=3-of-64``), and a merge reads only the parts that
may hold keys of its batch. Readers do not see the part.
"""

from __future__ import annotations

import os
import re
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import stored

# Slots for hashes of keys that landed in several batches: a bit each, 2 million numbers at most.
FILTER_SLOTS = 1 << 27
# Stored keys that a merge compares its whole batch with.
FEW_KEYS = 50_000
# Rows of a batch that every task can hold the keys of.
FEW_ROWS = 50_000


class Layout(NamedTuple):
    """How a table is split: into ``parts`` by a hash of ``column``."""

    column: str
    parts: int

    @property
    def name(self) -> str:
        return f"{self.column}_part"

    def part(self) -> Column:
        """The part that a row belongs to; null counts as blank."""
        hashed = F.xxhash64(F.coalesce(F.col(self.column).cast("string"), F.lit("")))
        return F.concat(F.pmod(hashed, F.lit(self.parts)).cast("string"), F.lit(f"-of-{self.parts}"))


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds data files."""
    return _has_data(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def _make_folder(spark: SparkSession, path: str) -> None:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hpath)


def _move(spark: SparkSession, old: str, new: str) -> None:
    source, target = map(spark._jvm.org.apache.hadoop.fs.Path, (old, new))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"{old} could not be moved to {new}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A small new file; readers see it once it is whole."""
    folder, name = os.path.split(path)
    unseen = f"{folder}/_{name}"
    hpath = spark._jvm.org.apache.hadoop.fs.Path(unseen)
    out = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(hpath)
    out.write(bytearray(text.encode()))
    out.close()
    _move(spark, unseen, path)


def _has_data(spark: SparkSession, path: str) -> bool:
    if not _fs_exists(spark, path):
        return False
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def complete_folders(spark: SparkSession, path: str, every: bool = False) -> list[str]:
    """The folders in ``path`` that a Spark job has written to its end, in order of their names; with ``every``, the others too."""
    if not _fs_exists(spark, path):
        return []
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath)
    folders = sorted(status.getPath().toString() for status in found if status.isDirectory())
    return [f for f in folders if every or _fs_exists(spark, f"{f}/_SUCCESS")]


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in order."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return sorted(s.getPath().toString() for s in hpath.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hpath) or [])


def table_layout(spark: SparkSession, path: str) -> Layout | None:
    """The layout that the names of a table's folders state, if it has one."""
    for folder in _found(spark, f"{path}/*_part=*-of-*"):
        column, parts = re.search(r"([^/]+)_part=\d+-of-(\d+)$", folder).groups()
        return Layout(column, int(parts))
    return None


def _with_parts(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """A table with the column of its layout."""
    reader = spark.read.format(fmt)
    recorded = _found(spark, f"{path}/_columns-*/_SUCCESS")
    if recorded:
        reader = reader.schema(spark.read.parquet(os.path.dirname(recorded[-1])).schema)
    return reader.load(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current contents of a lake table; rows written before a column was added have null there."""
    layout = table_layout(spark, path)
    table = _with_parts(spark, path, fmt)
    return table.drop(layout.name) if layout else table


def _record_columns(rows: DataFrame, path: str, fmt: str, table: DataFrame | None = None) -> None:
    """Notes the columns of a table whose files are about to differ in them.

    The note is an empty file with all columns, so that readers need not open
    every file to learn them. Columns are only ever added, so the note with the
    most counts.
    """
    spark = rows.sparkSession
    if not _has_data(spark, path):
        return
    table = read_table(spark, path, fmt) if table is None else table
    known, coming = ({c.lower() for c in df.columns} for df in (table, rows))
    if known == coming:
        return
    every = table.limit(0).unionByName(rows.limit(0), allowMissingColumns=True)
    spark.createDataFrame([], every.schema).write.mode("overwrite").parquet(f"{path}/_columns-{len(every.columns):05}")


def append_rows(rows: DataFrame, path: str, fmt: str = "parquet", layout: Layout | None = None, order_by: str | None = None) -> bool:
    """Appends a batch; an empty batch writes nothing (no file). Returns whether rows were written.

    ``layout`` lays out a new table; an existing one keeps its own. With
    ``order_by`` (a batch number) ``rows`` are a backlog of batches, which are
    appended one at a time in its order.
    """
    if order_by is not None:
        return _append_backlog(rows, path, fmt, layout, order_by)
    if rows.isEmpty():
        return False
    _write_more(rows, path, fmt, layout)
    return True


def _write_more(rows: DataFrame, path: str, fmt: str, layout: Layout | None, table: DataFrame | None = None) -> None:
    """Appends rows; ``table`` is the table as it is, if it has been opened already."""
    if _has_data(rows.sparkSession, path):
        layout = table_layout(rows.sparkSession, path)
        _record_columns(rows, path, fmt, table)
    if layout is None:
        rows.write.mode("append").format(fmt).save(path)
        return
    # Few files for each part; those of a part that holds a large share of the rows are written by several tasks.
    dealt = rows.withColumn(layout.name, layout.part()).hint("rebalance", layout.name)
    dealt.write.mode("append").format(fmt).partitionBy(layout.name).save(path)


def _append_backlog(rows: DataFrame, path: str, fmt: str, layout: Layout | None, order_by: str) -> bool:
    """Appends many batches, each in files of its own.

    Starting a job for each small batch takes far longer than writing it. So
    one job writes the files of all batches to a new folder beside the table,
    and then each batch is moved in, in order: wherever that stops, the table
    holds the batches up to there.
    """
    spark = rows.sparkSession
    if _has_data(spark, path):
        layout = table_layout(spark, path)
        _record_columns(rows, path, fmt)
    folders = {"_of_batch": F.col(order_by)} | ({layout.name: layout.part()} if layout else {})
    staged = f"{path.rstrip('/')}.backlog-{uuid.uuid4().hex[:8]}"
    rows.withColumns(folders).hint("rebalance", *folders).write.format(fmt).partitionBy(*folders).save(staged)

    found = _found(spark, f"{staged}/{'*=*/' * len(folders)}part-*")
    files = [re.search(r"_of_batch=(-?\d+)?[^/]*/(.*?)([^/]+)$", f).groups() + (f,) for f in found]
    for part in {part for _, part, _, _ in files}:
        _make_folder(spark, f"{path}/{part}")
    # Rows without a batch number come first. A task gives its files of all batches the same name.
    for batch, part, name, file in sorted(files, key=lambda f: (f[0] is not None, int(f[0] or 0))):
        _move(spark, file, f"{path}/{part}batch-{batch}-{name}")
    _delete(spark, staged)
    return bool(files)


def overwrite_table(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces a table's data and schema.

    When ``rows`` reads the table it replaces, they are first written to a new
    folder beside it, so the overwrite never deletes its own input.
    """
    spark = rows.sparkSession
    if _reads_path(rows, path):
        staged = f"{path.rstrip('/')}.staged-{uuid.uuid4().hex[:8]}"
        rows.write.mode("overwrite").format(fmt).save(staged)
        spark.read.format(fmt).load(staged).write.mode("overwrite").format(fmt).save(path)
        _delete(spark, staged)
        return
    rows.write.mode("overwrite").format(fmt).save(path)


def _reads_path(rows: DataFrame, path: str) -> bool:
    """Whether ``rows`` come from the table at ``path`` or a folder in it; compares folders, of which there are few, not files."""
    target = os.path.normpath(path.replace("file:", ""))
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            folders = [os.path.normpath(roots.apply(i).toString().replace("file:", "")) for i in range(roots.size())]
            if any(f"{folder}{os.sep}".startswith(target + os.sep) for folder in folders):
                return True
    return False


def _key_columns(df: DataFrame, keys: list[str], null_as_empty: bool):
    cols = []
    types = dict(df.dtypes)
    for k in keys:
        c = F.col(k)
        if null_as_empty and types.get(k) == "string":
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(f"_key_{k}"))
    return cols


def _rows_landed_again(keyed: DataFrame, key_names: list[str], order_by: str) -> tuple[DataFrame, DataFrame]:
    """Splits rows into those whose key may be in several batches, and the others, which are in one for certain.

    Only hashes of the keys are compared. Those found in several batches are
    sent to every task as bits of at most ``FILTER_SLOTS`` slots, so rows stay
    where they are, however many there are. A row that shares a slot by chance
    counts as one that may be repeated.
    """
    hashed = keyed.select(F.xxhash64(*key_names).alias("hash"), F.col(order_by).alias("batch"))
    again = hashed.groupBy("hash").agg(F.min("batch").alias("first"), F.max("batch").alias("last")).where("first < last")
    slot = f"pmod(hash, {FILTER_SLOTS}L)"
    bits = again.groupBy(F.expr(f"shiftright({slot}, 6)").alias("_word")).agg(F.expr(f"bit_or(shiftleft(1L, int({slot} & 63)))").alias("_bits"))
    placed = keyed.withColumn("_slot", F.pmod(F.xxhash64(*key_names), F.lit(FILTER_SLOTS).cast("long"))).withColumn("_word", F.shiftright("_slot", 6))
    marked = placed.join(F.broadcast(stored(bits, "landed-again")), "_word", "left")
    maybe = F.coalesce(F.getbit("_bits", (F.col("_slot") % 64).cast("int")) == 1, F.lit(False))
    return marked.where(maybe).select(*keyed.columns), marked.where(~maybe).select(*keyed.columns)


def first_batch_rows(rows: DataFrame, keys: list[str], order_by: str, null_as_empty: bool = True) -> DataFrame:
    """Rows whose ``order_by`` value is the smallest among rows sharing their key.

    Equals applying the batches one by one in ``order_by`` order to an
    insert-only table: the first batch holding a key inserts all its rows with
    that key, later ones insert none. Only keys landed in more than one batch
    need comparing, so only rows that may have one are shuffled. The keys are
    written as a table first, so that Spark can split the rows of a key that
    holds a large share of them.
    """
    key_names = [f"_key_{k}" for k in keys]
    keyed = rows.select("*", *_key_columns(rows, keys, null_as_empty))
    maybe, once = _rows_landed_again(keyed, key_names, order_by)
    maybe = stored(maybe, "maybe-landed-again")
    batches = maybe.groupBy(*key_names).agg(F.min(order_by).alias("_first"), F.max(order_by).alias("_last"))
    again = stored(batches.where("_first < _last").drop("_last"), "first-batches")
    kept = maybe.join(again, key_names, "left").filter(F.col("_first").isNull() | (F.col(order_by) == F.col("_first")))
    return once.select(*rows.columns).union(kept.select(*rows.columns))


def _key_digest(df: DataFrame, keys: list[str], null_as_empty: bool) -> Column:
    """16 bytes that stand for a row's key; null if a part of the key is, as such a key equals no other."""
    parts = _key_columns(df, keys, null_as_empty)
    whole = reduce(Column.__and__, [part.isNotNull() for part in parts])
    # Each part has a digest of its own, so that no two keys run together to the same text.
    each = [F.md5(part.cast("string").cast("binary")) for part in parts]
    return F.when(whole, F.unhex(F.md5(F.concat(*each).cast("binary")))).alias("_digest")


def new_rows(rows: DataFrame, target: DataFrame, keys: list[str], null_as_empty: bool = True) -> DataFrame:
    """Rows whose key is not stored in ``target``.

    Digests of the keys are compared, which are much shorter than the keys. The
    stored ones are first reduced to those present in the batch (a left-semi
    join whose small side adaptive execution can broadcast), so a small batch
    does not shuffle the whole table's. The result is written as a table before
    the batch is compared with it, so that Spark can split the rows of a key
    that holds a large share of the batch. Where many keys are stored already,
    as in a rerun, the few that are not are looked for instead, so the rows to
    be dropped are not shuffled.
    """
    batch = rows.select("*", _key_digest(rows, keys, null_as_empty))
    landed = batch.select("_digest").distinct()
    known = target.select(_key_digest(target, keys, null_as_empty)).join(landed, "_digest", "left_semi").distinct()
    found = stored(landed.join(known.withColumn("_known", F.lit(True)), "_digest", "left"), "landed-keys")
    known = found.where("_known").select("_digest")
    if known.count() <= FEW_KEYS:
        return batch.join(known, "_digest", "left_anti").drop("_digest")
    fresh = found.where("_known IS NULL").select(F.col("_digest").alias("_new"))
    return batch.join(fresh, F.col("_digest").eqNullSafe(F.col("_new")), "left_semi").drop("_digest")


def new_of_few(rows: DataFrame, target: DataFrame, keys: list[str], null_as_empty: bool = True) -> DataFrame:
    """:func:`new_rows` for at most ``FEW_ROWS`` rows: their keys are sent to where the stored ones are, so it is a single query."""
    key_names = [f"_key_{k}" for k in keys]
    batch = rows.select("*", *_key_columns(rows, keys, null_as_empty))
    stored_keys = target.select(*_key_columns(target, keys, null_as_empty))
    known = stored_keys.join(F.broadcast(batch.select(*key_names)), key_names, "left_semi").distinct()
    return batch.join(F.broadcast(known), key_names, "left_anti").drop(*key_names)


def merge_new_rows(rows: DataFrame, path: str, keys: list[str], order_by: str | None = None,
                   null_as_empty: bool = True, fmt: str = "parquet", parts: int = 0, in_turn: bool = False,
                   few: bool = False) -> None:
    """Insert-only merge of ``rows`` into the table at ``path`` on ``keys``.

    Rows whose key is already stored are dropped; all others are inserted,
    repeats of a new key included. With ``order_by`` (a batch number) only the
    rows of the earliest batch holding each key are inserted, which is what
    merging those batches one at a time in order gives. The table is created
    when absent; any other failure propagates and leaves the table as it was.
    Rerunning with the same rows adds nothing.

    With ``parts`` a new table is laid out in so many parts by the first key,
    for tables that small batches are merged into often. With ``in_turn`` the
    batches of ``order_by`` are also added one at a time, so that the table
    goes through the same states as if each had been merged on its own.
    ``few`` says that there are at most ``FEW_ROWS`` rows, of a single batch, which takes fewer jobs.
    """
    backlog = order_by if in_turn else None
    spark = rows.sparkSession
    batch = rows
    if order_by is not None:
        rows = first_batch_rows(rows, keys, order_by, null_as_empty)
    if not _has_data(spark, path):
        layout = Layout(keys[0], parts) if parts else None
        if backlog is None:
            _write_more(rows, path, fmt, layout)
        else:
            append_rows(rows, path, fmt, layout, backlog)
        return
    target = parts_of_batch(batch, path, keys, fmt)
    layout = table_layout(spark, path)
    incoming = (new_of_few if few else new_rows)(rows, target, keys, null_as_empty)
    columns = [c for c in target.columns if layout is None or c != layout.name]
    missing = [c for c in columns if c not in incoming.columns]
    incoming = incoming.select(*incoming.columns, *[F.lit(None).cast(target.schema[c].dataType).alias(c) for c in missing])
    incoming = incoming.select(*columns, *[c for c in incoming.columns if c not in columns])
    if not few:
        append_rows(incoming, path, fmt, order_by=backlog)
        return
    incoming = incoming.coalesce(1).persist()
    if not incoming.isEmpty():
        _write_more(incoming, path, fmt, layout, target.select(*columns))
    incoming.unpersist()


def parts_of_batch(batch: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> DataFrame:
    """The parts of a table that may hold keys of a batch; all of it if it is not laid out by one of the keys."""
    layout = table_layout(batch.sparkSession, path)
    table = _with_parts(batch.sparkSession, path, fmt)
    if layout is None or layout.column not in keys:
        return table
    # At most as many values as the table has parts.
    touched = [row.part for row in batch.select(layout.part().alias("part")).distinct().collect()]
    return table.where(F.col(layout.name).isin(touched))
