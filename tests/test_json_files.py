"""Readers of JSON file trees, on made-up files."""

from __future__ import annotations

from playmart.sources import json_files


def test_compressed_files_are_read(spark, scratch_dir):
    rows = spark.createDataFrame([(1,), (2,)], "ts long")
    rows.coalesce(1).write.option("compression", "gzip").json(f"{scratch_dir}/log/2018/11")
    rows.coalesce(1).write.json(f"{scratch_dir}/log/2018/12")
    assert json_files.read_log_files(spark, f"{scratch_dir}/log").count() == 4
    assert json_files.read_json_declared(spark, f"{scratch_dir}/log", recursive=True).count() == 4
