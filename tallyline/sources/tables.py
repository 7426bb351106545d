"""Reading the landed input tables of a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table such as ``bronze_transactions`` or ``bank_accounts``."""
    return spark.read.parquet(table_path(folder, name))
