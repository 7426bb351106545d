"""Session settings and the shared work folder.

Jobs that write intermediate tables put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never on a machine-local path,
so a lost executor can be replaced and its work recomputed or re-read. A
local session with no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every session of the engine should carry.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "tallyline") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one is given a fresh folder; on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Texts reach Python in batches of at most this size, which bounds the memory of a task.
BATCH_BYTES = 8 * 1024 * 1024


def bounded_batches(spark: SparkSession) -> None:
    """Limits the bytes, not only the rows, of each batch that Python receives."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


# Folders of the tables to be deleted at the end of a step.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that :func:`stored` makes within; for steps whose result is written before they end."""
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, made):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows as a table in a new work folder, which later steps read instead of computing them again."""
    path = work_folder(df.sparkSession, purpose)
    if (made := _passing.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def together(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Runs steps that do not need each other's results at the same time; fails if one of them does, after all have ended."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


# Rows of a few short columns that every task can hold.
LOOKUP_ROWS = 1_000_000


def stored_lookup(df: DataFrame, purpose: str) -> DataFrame:
    """A :func:`stored` table of short rows to join a long one with; sent to every task if it is small, so the long one is not shuffled.

    A session that has switched broadcasts off (a negative threshold) gets none.
    """
    table = stored(df, purpose)
    allowed = not df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return F.broadcast(table) if allowed and table.count() <= LOOKUP_ROWS else table
