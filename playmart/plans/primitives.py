"""Single-step operations of the pipeline, each run over the real tables.

These are the building blocks the table builders use (projections, filters,
joins, counts, sorts, calendar parts, writes), exposed one by one so each can
be run and checked on its own. Most are one Spark call; none is wrapped in a
helper beyond what the builders already use.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import session
from playmart.functions.predicates import all_present, is_play
from playmart.functions.time import calendar_columns, epoch_ms_to_timestamp
from playmart.operators.lookup import least_id_by, pair_matched, pair_unmatched
from playmart.plans import profile, star
from playmart.schemas import ARTISTS, SONGS, TIME
from playmart.sources import lake, tables


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.catalog(spark, tables_dir)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.listen_events(spark, tables_dir)


# ------------------------------------------------------------ sinks

def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the artists table unpartitioned (refusing an existing path); read it back."""
    root = session.fresh_dir(spark, "sink")
    lake.write_table(star.build_artists(_catalog(spark, tables_dir)), root, ARTISTS, mode="error")
    return lake.read_table(spark, root, ARTISTS)


def sink_parquet_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write songs in year/artist_id folders; read back with declared types."""
    root = session.fresh_dir(spark, "sink")
    lake.write_table(star.build_songs(_catalog(spark, tables_dir)), root, SONGS, mode="error")
    return lake.read_table(spark, root, SONGS)


def sink_capped(spark: SparkSession, tables_dir: str, cap: int = 5) -> DataFrame:
    """Write at most ``cap`` time rows (all rows when cap <= 0); read back."""
    root = session.fresh_dir(spark, "sink")
    lake.write_table(star.build_time(star.plays(_log(spark, tables_dir))), root, TIME, cap=cap)
    return lake.read_table(spark, root, TIME)


def sink_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write songs twice to one path; the second write replaces the first."""
    root = session.fresh_dir(spark, "sink")
    songs = star.build_songs(_catalog(spark, tables_dir))
    lake.write_table(songs, root, SONGS)
    lake.write_table(songs, root, SONGS)
    return lake.read_table(spark, root, SONGS)


# ------------------------------------------------- projections, filters

def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog(spark, tables_dir).select(*SONGS.columns)


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog(spark, tables_dir).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log(spark, tables_dir).select("ts", epoch_ms_to_timestamp("ts").alias("start_time"))


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log(spark, tables_dir).where(is_play())


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log(spark, tables_dir).where(all_present("ts", "userId", "level"))


def filter_having(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.multi_name_artists(tables.song_records(spark, tables_dir))


# ------------------------------------------------------------ joins

def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays joined to the song with the reported title.

    Common titles are shared by many songs; the least song ID stands for them,
    so the join never returns more rows than there are plays.
    """
    catalog, log = _catalog(spark, tables_dir), _log(spark, tables_dir)
    staged = star.stage_plays(log)
    songs = least_id_by(star.build_songs(catalog), "title", "song_id")
    return staged.join(songs, staged["song"] == songs["title"], "inner")


def join_star_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays resolved through the title and the artist-name lookups.

    Each lookup is first reduced to one ID per title or name (the least), so
    common titles and names cannot multiply play rows.
    """
    catalog, log = _catalog(spark, tables_dir), _log(spark, tables_dir)
    staged = star.stage_plays(log)
    by_title = least_id_by(star.build_songs(catalog), "title", "song_id")
    by_name = least_id_by(star.build_artists(catalog), "name", "artist_id")
    return staged.join(by_title, staged["song"] == by_title["title"]).join(
        by_name, staged["artist"] == by_name["name"]
    )


def join_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid plays whose (song, artist) matches no catalog record."""
    return pair_unmatched(profile.valid_plays(_log(spark, tables_dir)), tables.song_records(spark, tables_dir))


def join_semi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid plays whose (song, artist) matches a catalog record."""
    return pair_matched(profile.valid_plays(_log(spark, tables_dir)), tables.song_records(spark, tables_dir))


def join_semi_using(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalog (artist_id, artist_name) of artists with several names."""
    catalog = tables.song_records(spark, tables_dir)
    return catalog.select("artist_id", "artist_name").distinct().join(
        profile.multi_name_artists(catalog), "artist_id", "left_semi"
    )


# ------------------------------------------------ counts and ordering

def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL userId values per play timestamp among valid plays."""
    return profile.valid_plays(_log(spark, tables_dir)).groupBy("ts").agg(F.count("userId").alias("users"))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.plays(_log(spark, tables_dir)).select("start_time").distinct()


def sort_asc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        tables.song_records(spark, tables_dir).select("artist_id", "artist_name").distinct()
        .orderBy(F.asc_nulls_first("artist_id"), F.asc_nulls_first("artist_name"))
    )


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.multi_name_artists(tables.song_records(spark, tables_dir)).orderBy(
        F.desc("names"), F.asc_nulls_last("artist_id")
    )


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A preview: the first ``n`` songs in grain order."""
    return star.build_songs(_catalog(spark, tables_dir)).orderBy(F.asc_nulls_last("song_id")).limit(n)


# ------------------------------------------------------ time parts

def epoch_ms_to_timestamp_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive_column(spark, tables_dir)


def _time_part(spark: SparkSession, tables_dir: str, part: str) -> DataFrame:
    staged = star.plays(_log(spark, tables_dir)).select("start_time").distinct()
    return staged.select("start_time", calendar_columns("start_time")[part].alias(part))


def time_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _time_part(spark, tables_dir, "hour")


def time_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _time_part(spark, tables_dir, "day")


def time_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _time_part(spark, tables_dir, "week")


def time_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _time_part(spark, tables_dir, "month")


def time_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _time_part(spark, tables_dir, "year")


def time_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _time_part(spark, tables_dir, "weekday")


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact grains with a unique (not dense) id that needs no extra shuffle."""
    catalog, log = _catalog(spark, tables_dir), _log(spark, tables_dir)
    facts = star.build_songplays(
        star.plays(log), star.build_songs(catalog), star.build_artists(catalog), ids="fast"
    )
    return facts.select("start_time", "user_id", "session_id", "songplay_id")


# ------------------------------------------------------------ layout

def repartition_by_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time table clustered by its (year, month) folders before a write."""
    return lake.lay_out(star.build_time(star.plays(_log(spark, tables_dir))), TIME)


def cache_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and time counted from one shared, persisted scan of the plays.

    The cache is released once both counts are known.
    """
    staged = star.stage_plays(_log(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    users = star.build_users(staged).agg(F.lit("users").alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
    time = star.build_time(staged).agg(F.lit("time").alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
    try:
        counts = users.unionByName(time).collect()
    finally:
        staged.unpersist()
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


# ------------------------------------------------------------ SQL oracles

PROJECT_COLUMNS_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_records"
PROJECT_RENAME_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM song_records
"""
DERIVE_COLUMN_SQL = "SELECT ts, make_timestamp(ts * 1000) AS start_time FROM listen_events"
FILTER_EQUALS_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"
FILTER_NOT_NULL_SQL = "SELECT * FROM listen_events WHERE ts IS NOT NULL AND userId IS NOT NULL AND level IS NOT NULL"
COUNT_ROWS_SQL = "SELECT count(*) AS n FROM listen_events"
DISTINCT_ROWS_SQL = f"SELECT DISTINCT start_time FROM ({star.STAGED_PLAYS_SQL})"
COUNT_BY_KEY_SQL = f"SELECT ts, count(userId) AS users FROM ({profile.VALID_SQL}) GROUP BY ts"
_VALID_COLUMNS = "ts, userId, sessionId, song, artist, level, firstName, lastName, gender, location, userAgent"
JOIN_SEMI_SQL = f"""
SELECT {_VALID_COLUMNS} FROM ({profile.VALID_SQL}) v
WHERE EXISTS (SELECT 1 FROM song_records c WHERE c.title = v.song AND c.artist_name = v.artist)
"""
JOIN_ANTI_SQL = f"""
SELECT {_VALID_COLUMNS} FROM ({profile.VALID_SQL}) v
WHERE NOT EXISTS (SELECT 1 FROM song_records c WHERE c.title = v.song AND c.artist_name = v.artist)
"""
SORT_ASC_SQL = "SELECT DISTINCT artist_id, artist_name FROM song_records"
LIMIT_ROWS_SQL = f"SELECT * FROM ({star.SONGS_SQL}) ORDER BY song_id ASC NULLS LAST LIMIT 5"
