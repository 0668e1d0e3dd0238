"""Writing and reading the lake's Parquet tables.

A lake is a root folder with one sub-folder per table. Writes replace a
table's previous contents with a *static* overwrite, so partitions absent from
the new data disappear. Reads use the declared schema, so partition columns
keep their declared types (``"007"`` stays text) and the declared column order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import LakeTable
from playmart.sources import folders


def table_dir(lake_root: str, table: LakeTable) -> str:
    return f"{lake_root.rstrip('/')}/{table.name}"


def lay_out(df: DataFrame, table: LakeTable) -> DataFrame:
    """Cluster rows by the table's partition columns before writing.

    ``songs`` has many small folders (one per year and artist): hashing on
    the partition columns gives each folder exactly one writer and one file.
    The cost is the number of folders, not of bytes, so the number of writers
    is stated; adaptive execution would merge them by size.
    ``time`` and ``songplays`` have a few large folders (months): a plain
    hash would send a whole month to one task, so the rebalance hint lets
    adaptive execution split them into advisory-size files.
    """
    if not table.partition_by:
        return df
    if table.clustering == "hash":
        writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(writers, *table.partition_by)
    return df.hint("rebalance", *table.partition_by)


def write_table(
    df: DataFrame,
    lake_root: str,
    table: LakeTable,
    cap: int = 0,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> int:
    """Write ``df`` as ``table`` under ``lake_root``; returns the number of rows written.

    ``cap > 0`` writes at most that many rows (a test aid); ``cap <= 0``
    writes all rows. The cap is applied before the layout, so a capped write
    is a small gather rather than a full shuffle. ``mode="error"`` refuses an
    existing path; ``"overwrite"`` replaces it (static: stale partitions go);
    ``"append"`` adds files without touching other partitions.
    ``dynamic=True`` with ``"overwrite"`` replaces only the partitions present
    in ``df`` and leaves every other partition as it is.

    Rows are counted in the writing stage, after the layout's shuffle, so a
    shuffle task that runs again isn't counted twice.
    """
    path = table_dir(lake_root, table)
    out = df.select(*table.columns)
    if cap > 0:
        out = out.limit(cap)
    written = Observation(f"written_{table.name}")
    rows = lay_out(out, table).observe(written, F.count(F.lit(1)).alias("rows"))
    mounted = folders.mounted_path(df, path) if table.clustering == "hash" and not dynamic else None
    writer = (out.limit(0) if mounted else rows).write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if table.partition_by:
        writer = writer.partitionBy(*table.partition_by)
    if mounted:
        # Spark refuses or clears what is there, as the mode says; the rows come after.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        folders.append_folders(rows, mounted, table.partition_by)
    else:
        writer.parquet(path)
    try:
        return int(written.get["rows"])
    except KeyError:
        # A plan that is proven empty while it runs drops the observation.
        return 0


def read_table(spark: SparkSession, lake_root: str, table: LakeTable) -> DataFrame:
    """Read a lake table back with its declared types and column order."""
    path = table_dir(lake_root, table)
    return (
        spark.read.schema(table.schema)
        .option("basePath", path)
        .parquet(path)
        .select(*table.columns)
    )



def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files under ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
