"""Tables of many small partition folders, on made-up rows."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playmart import session
from playmart.schemas import SONGS
from playmart.sources import folders, lake

# Made-up artist ids with all that a folder's name can't hold, or that reads like a number.
ODD_IDS = ["007", "a/b", "50%", "x=y:z", "q?*#", "[{^}]", "it's \"so\"", "back\\slash", "é ü", "tab\there", None]


def _songs(spark, ids):
    rows = [(f"S{i}", f"title {i}", artist, 2000 + i % 2 if i % 5 else None, i / 2) for i, artist in enumerate(ids)]
    return spark.createDataFrame(rows, SONGS.schema)


def _folders(root: str) -> set[str]:
    return {str(f.parent.relative_to(root)) for f in Path(root).rglob("part-*.parquet")}


def test_songs_stand_in_the_folders_that_spark_names(spark, scratch_dir):
    songs = _songs(spark, ODD_IDS)
    assert lake.write_table(songs, scratch_dir, SONGS) == len(ODD_IDS)
    songs.write.partitionBy(*SONGS.partition_by).parquet(f"{scratch_dir}/plain")
    assert _folders(f"{scratch_dir}/songs") == _folders(f"{scratch_dir}/plain")
    assert sorted(lake.read_table(spark, scratch_dir, SONGS).collect(), key=str) == sorted(songs.collect(), key=str)


def test_each_song_folder_is_made_without_checksum_files_or_leftovers(spark, scratch_dir):
    songs = _songs(spark, [f"A{i}" for i in range(300)])
    lake.write_table(songs, scratch_dir, SONGS)
    files = [f for f in Path(f"{scratch_dir}/songs").rglob("*") if f.is_file() and "=" in f.parent.name]
    assert len(files) == 300
    assert not list(Path(f"{scratch_dir}/songs").glob("_staged*"))


def test_empty_and_missing_values_share_a_folder(spark, scratch_dir):
    folders.append_folders(_songs(spark, ["", None, "A", "", None]).withColumn("year", F.lit(0)).coalesce(1), f"{scratch_dir}/songs", SONGS.partition_by)
    assert sorted((r.song_id, r.artist_id) for r in lake.read_table(spark, scratch_dir, SONGS).collect()) == [
        ("S0", None), ("S1", None), ("S2", "A"), ("S3", None), ("S4", None)]


def test_modes_replace_refuse_and_append(spark, scratch_dir):
    lake.write_table(_songs(spark, ["A", "B"]), scratch_dir, SONGS)
    lake.write_table(_songs(spark, ["A"]), scratch_dir, SONGS)
    assert [r.artist_id for r in lake.read_table(spark, scratch_dir, SONGS).collect()] == ["A"]
    lake.write_table(_songs(spark, ["A", "C"]), scratch_dir, SONGS, mode="append")
    assert sorted(r.artist_id for r in lake.read_table(spark, scratch_dir, SONGS).collect()) == ["A", "A", "C"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        lake.write_table(_songs(spark, ["D"]), scratch_dir, SONGS, mode="error")
    assert lake.read_table(spark, scratch_dir, SONGS).count() == 3


def test_json_lines_match_sparks(spark, scratch_dir):
    songs = _songs(spark, ODD_IDS).withColumn("letter", F.substring("title", 7, 1))
    folders.append_folders(songs, f"{scratch_dir}/lines", ("letter",), kind="json")
    songs.write.partitionBy("letter").json(f"{scratch_dir}/plain")
    lines = [sorted(r.value for r in spark.read.text(f"{scratch_dir}/{name}").collect()) for name in ("lines", "plain")]
    assert lines[0] == lines[1]


def test_a_task_reads_many_small_files(spark, scratch_dir):
    session.prepare(spark)
    lake.write_table(_songs(spark, [f"A{i}" for i in range(300)]), scratch_dir, SONGS)
    assert lake.read_table(spark, scratch_dir, SONGS).rdd.getNumPartitions() < 30


def test_thousands_of_folders_are_listed_in_few_tasks(spark, scratch_dir):
    session.prepare(spark)
    folders.append_folders(_songs(spark, [f"A{i}" for i in range(100)]), f"{scratch_dir}/lines", ("artist_id",), kind="json")
    spark.sparkContext.setJobGroup("listing", "listing")
    spark.read.schema(SONGS.schema).json(f"{scratch_dir}/lines/*/*.json")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    seen = spark.sparkContext.statusTracker()
    stages = [s for job in seen.getJobIdsForGroup("listing") for s in seen.getJobInfo(job).stageIds]
    assert 0 < sum(seen.getStageInfo(s).numTasks for s in stages) <= 64
