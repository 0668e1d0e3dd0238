"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playmart.session import fresh_dir
from playmart.sources.tables import read_table

DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage, and gives the planner the measured size: it broadcasts
    the table in a later join only below ``spark.sql.autoBroadcastJoinThreshold``
    and shuffles it otherwise. What was shuffled for the table is deleted once it
    is written, so that disks hold one step's shuffles and not those of all steps.
    """
    path, conf = fresh_dir(df.sparkSession, purpose), df.sparkSession.conf
    before = conf.get(DELETE_SHUFFLES)
    conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(DELETE_SHUFFLES, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that ``written`` made, once all that was built from them is written too."""
    for table in tables:
        folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def ids_repeat(docs: DataFrame) -> bool:
    """Whether two rows share a ``doc_id``, or both have none."""
    return bool(docs.groupBy("doc_id").count().where("count > 1").limit(1).count())


def small_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes``, so that a task's memory doesn't follow the size of Spark's batches."""
    for batch in batches:
        rows = max(1, batch.num_rows * max_bytes // max(batch.nbytes, max_bytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
