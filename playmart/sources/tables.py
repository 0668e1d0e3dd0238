"""The service's raw tables as stored in a folder of Parquet files.

``tables_dir`` holds one ``<name>.parquet`` per source. Readers return lazy
DataFrames; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import CATALOG_SCHEMA, LOG_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def song_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog record read, one row per song file (copies included)."""
    return read_table(spark, tables_dir, "song_records")


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog restricted to the ten declared song-file fields.

    Reading with the declared schema means only these columns are scanned.
    """
    return spark.read.schema(CATALOG_SCHEMA).parquet(table_path(tables_dir, "song_records"))


def listen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity log, one row per event line, with its source file."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(tables_dir, "listen_events"))


def member_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "member_snapshot")


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_ledger")
