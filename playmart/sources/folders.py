"""A sink for tables of very many small partition folders on a mounted disk, as Parquet or JSON files.

On such disks Hadoop starts a process for every folder and file that it makes,
to set its permissions. With one small file to a folder that takes far longer
than writing the rows, so tasks make the files themselves.
"""

from __future__ import annotations

import errno
import os
import re
import shutil
from dataclasses import dataclass
from itertools import groupby
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

# What Spark doesn't write into a folder's name as it is.
RESERVED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def mounted_path(df: DataFrame, path: str) -> str | None:
    """``path`` as a path of the operating system, or None if it lies in another kind of store."""
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.makeQualified(folder).toUri().getPath() if store.getUri().getScheme() == "file" else None


def append_folders(df: DataFrame, path: str, partition_by: tuple[str, ...], kind: str = "parquet") -> None:
    """Add the rows of ``df`` to the partition folders under ``path``, a path of the operating system.

    Each task writes one file to each folder of which it has rows. ``kind`` is
    ``parquet`` or ``json``.
    """
    if kind == "json":
        df = df.select(*partition_by, F.to_json(F.struct(*(c for c in df.columns if c not in partition_by))).alias("value"))
    df.sparkSession.dataSource.register(PartitionFolders)
    # An empty text has the same folder as NULL, so their rows must come together.
    named = df.withColumns({c: F.nullif(F.col(c).cast("string"), F.lit("")) for c in partition_by}).sortWithinPartitions(*partition_by)
    named.write.format(PartitionFolders.name()).mode("append").options(path=path, folders=",".join(partition_by), kind=kind).save()


def folder_name(column: str, value: str | None) -> str:
    return f"{column}={RESERVED.sub(lambda c: f'%{ord(c[0]):02X}', value) if value else NO_VALUE}"


def move_into(source: str, target: str) -> None:
    """Move a file or folder; what a folder of that name already holds stays."""
    try:
        os.rename(source, target)
    except OSError as taken:
        if taken.errno not in (errno.ENOTEMPTY, errno.EEXIST):
            raise
        for name in os.listdir(source):
            move_into(f"{source}/{name}", f"{target}/{name}")


class JsonLines:
    """Writes the texts in column ``value``, one to a line."""

    def __init__(self, file: str):
        self.file = open(file, "w", encoding="utf-8", newline="\n")

    def write_batch(self, rows) -> None:
        self.file.writelines(f"{text}\n" for text in rows["value"].to_pylist())

    def close(self) -> None:
        self.file.close()


@dataclass
class Staged(WriterCommitMessage):
    folder: str


class PartitionFolders(DataSource):
    @classmethod
    def name(cls) -> str:
        return "partition_folders"

    def writer(self, schema, overwrite: bool) -> FolderWriter:
        return FolderWriter(self.options["path"], self.options["folders"].split(","), self.options["kind"])


class FolderWriter(DataSourceArrowWriter):
    """Tasks write to folders of their own; those of finished tasks are moved into the table at the end."""

    def __init__(self, path: str, partition_by: list[str], kind: str):
        self.path, self.partition_by, self.kind = path, partition_by, kind
        self.staging = f"{path}/_staged-{uuid4().hex}"

    def opened(self, file: str, schema) -> JsonLines | pq.ParquetWriter:
        return JsonLines(file) if self.kind == "json" else pq.ParquetWriter(file, schema, store_schema=False)

    def write(self, batches) -> Staged:
        root, file = f"{self.staging}/{uuid4().hex}", f"part-{uuid4().hex}.{self.kind}"
        os.makedirs(root)
        current = out = None
        for batch in batches:
            rows, start = batch.drop_columns(self.partition_by), 0
            for values, run in groupby(zip(*(batch[c].to_pylist() for c in self.partition_by))):
                if values != current:
                    if out:
                        out.close()
                    folder = "/".join([root, *map(folder_name, self.partition_by, values)])
                    os.makedirs(folder, exist_ok=True)
                    current, out = values, self.opened(f"{folder}/{file}", rows.schema)
                size = sum(1 for _ in run)
                out.write_batch(rows.slice(start, size))
                start += size
        if out:
            out.close()
        return Staged(root)

    def commit(self, messages) -> None:
        for done in messages:
            move_into(done.folder, self.path)
        shutil.rmtree(self.staging, ignore_errors=True)
        open(f"{self.path}/_SUCCESS", "w").close()

    def abort(self, messages) -> None:
        shutil.rmtree(self.staging, ignore_errors=True)
