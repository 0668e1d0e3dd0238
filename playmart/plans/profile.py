"""Profiling the raw inputs: key counts, duplicates, name conflicts, coverage.

*Valid plays* are song plays with time, user and level present, reduced to one
row per (ts, userId): the least row by sessionId, song, artist, level,
firstName, lastName, gender, location, userAgent (NULLs last). A *pair match*
is a catalog record with ``title = song`` and ``artist_name = artist``, both
exact. Counts are one-row DataFrames with a column ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import session
from playmart.functions.predicates import all_present, is_play
from playmart.operators.dedup import count_distinct_rows, keep_first
from playmart.operators.lookup import pair_matched, pair_unmatched, records_played
from playmart.operators.topk import top_k
from playmart.sources import tables

VALID_ORDER = [
    "sessionId", "song", "artist", "level", "firstName", "lastName", "gender", "location", "userAgent",
]
IDENTITY = ["userId", "firstName", "lastName", "gender"]


# ---------------------------------------------------------------- builders

def valid_plays(log: DataFrame) -> DataFrame:
    """One row per (ts, userId) among plays with ts, userId and level present."""
    candidates = log.where(is_play() & all_present("ts", "userId", "level"))
    return keep_first(candidates, ["ts", "userId"], VALID_ORDER, VALID_ORDER)


def multi_name_artists(catalog: DataFrame) -> DataFrame:
    """Artist IDs (NULL is a group) with more than one distinct non-NULL name."""
    return (
        catalog.groupBy("artist_id")
        .agg(F.count_distinct("artist_name").alias("names"))
        .where(F.col("names") > 1)
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------- runnables

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return tables.song_records(spark, tables_dir), tables.listen_events(spark, tables_dir)


def profile_staging_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the log (every page, copies included) and of the catalog."""
    catalog, log = _inputs(spark, tables_dir)
    return log.agg(F.lit("listen_events").alias("table_name"), F.count(F.lit(1)).alias("n_rows")).unionByName(
        catalog.agg(F.lit("song_records").alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
    )


def profile_valid_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, log = _inputs(spark, tables_dir)
    return _count(valid_plays(log))


def profile_unmatched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, tables_dir)
    return _count(pair_unmatched(valid_plays(log), catalog))


def profile_play_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, log = _inputs(spark, tables_dir)
    return count_distinct_rows(valid_plays(log), ["ts"])


def profile_concurrent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timestamp at which more than one user has a valid play."""
    _, log = _inputs(spark, tables_dir)
    return (
        valid_plays(log).groupBy("ts").agg(F.count("userId").alias("users")).where(F.col("users") > 1)
    )


def profile_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, log = _inputs(spark, tables_dir)
    return count_distinct_rows(valid_plays(log), IDENTITY)


def profile_matched_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities whose earliest valid play has a pair match."""
    catalog, log = _inputs(spark, tables_dir)
    first = keep_first(valid_plays(log), IDENTITY, ["ts", *VALID_ORDER], ["ts", "song", "artist"])
    return pair_matched(first, catalog).select(*IDENTITY)


def profile_matched_users_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities with at least one valid play that has a pair match."""
    catalog, log = _inputs(spark, tables_dir)
    return pair_matched(valid_plays(log), catalog).select(*IDENTITY).distinct()


def profile_song_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, _ = _inputs(spark, tables_dir)
    return catalog.agg(F.count_distinct("song_id").alias("n"))


def profile_played_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, tables_dir)
    return count_distinct_rows(records_played(catalog, valid_plays(log)), ["song_id"])


def profile_artist_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, _ = _inputs(spark, tables_dir)
    return count_distinct_rows(catalog.where(F.col("artist_id").isNotNull()), ["artist_id", "artist_name"])


def profile_multi_name_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, _ = _inputs(spark, tables_dir)
    return multi_name_artists(catalog).orderBy(F.desc("names"), F.asc_nulls_last("artist_id"))


def profile_top_multi_name_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten IDs with the most names, each row carrying the total of such IDs."""
    catalog, _ = _inputs(spark, tables_dir)
    multi = multi_name_artists(catalog)
    best = top_k(multi, 10, [F.desc("names"), F.asc_nulls_last("artist_id")])
    total = multi.agg(F.count(F.lit(1)).alias("total"))
    return (
        best.withColumn("_k", F.lit(1))
        .join(total.withColumn("_k", F.lit(1)), "_k")
        .select("rank", "artist_id", "names", "total")
    )


def profile_artist_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct spelling of each artist that has several, by artist ID."""
    catalog, _ = _inputs(spark, tables_dir)
    multi = multi_name_artists(catalog).where(F.col("artist_id").isNotNull()).select("artist_id")
    return (
        catalog.select("artist_id", "artist_name").distinct()
        .join(multi, "artist_id", "left_semi")
        .orderBy(F.asc_nulls_last("artist_id"))
    )


def profile_played_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, tables_dir)
    return count_distinct_rows(records_played(catalog, valid_plays(log)), ["artist_id"])


# ------------------------------------------------------------ SQL oracles

VALID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ts, userId ORDER BY sessionId ASC NULLS LAST,
      song ASC NULLS LAST, artist ASC NULLS LAST, level ASC NULLS LAST,
      firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST,
      location ASC NULLS LAST, userAgent ASC NULLS LAST) AS rn
  FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND level IS NOT NULL)
WHERE rn = 1
"""

_PAIR = "EXISTS (SELECT 1 FROM song_records c WHERE c.title = v.song AND c.artist_name = v.artist)"

STAGING_COUNTS_SQL = """
SELECT 'listen_events' AS table_name, count(*) AS n_rows FROM listen_events
UNION ALL SELECT 'song_records', count(*) FROM song_records
"""
VALID_COUNT_SQL = f"SELECT count(*) AS n FROM ({VALID_SQL})"
UNMATCHED_SQL = f"SELECT count(*) AS n FROM ({VALID_SQL}) v WHERE NOT {_PAIR}"
PLAY_TIMES_SQL = f"SELECT count(DISTINCT ts) AS n FROM ({VALID_SQL})"
CONCURRENT_SQL = f"SELECT ts, count(userId) AS users FROM ({VALID_SQL}) GROUP BY ts HAVING count(userId) > 1"
USER_COUNT_SQL = f"SELECT count(*) AS n FROM (SELECT DISTINCT userId, firstName, lastName, gender FROM ({VALID_SQL}))"
MATCHED_USERS_SQL = f"""
SELECT userId, firstName, lastName, gender FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, firstName, lastName, gender ORDER BY ts,
      sessionId ASC NULLS LAST, song ASC NULLS LAST, artist ASC NULLS LAST, level ASC NULLS LAST,
      location ASC NULLS LAST, userAgent ASC NULLS LAST) AS rk
  FROM ({VALID_SQL})) v
WHERE rk = 1 AND {_PAIR}
"""
MATCHED_USERS_ANY_SQL = f"SELECT DISTINCT userId, firstName, lastName, gender FROM ({VALID_SQL}) v WHERE {_PAIR}"
SONG_COUNT_SQL = "SELECT count(DISTINCT song_id) AS n FROM song_records"
_PLAYED_RECORDS = f"""
SELECT * FROM song_records c WHERE EXISTS (
  SELECT 1 FROM ({VALID_SQL}) v WHERE c.title = v.song AND c.artist_name = v.artist)
"""
PLAYED_SONGS_SQL = f"SELECT count(*) AS n FROM (SELECT DISTINCT song_id FROM ({_PLAYED_RECORDS}))"
PLAYED_ARTISTS_SQL = f"SELECT count(*) AS n FROM (SELECT DISTINCT artist_id FROM ({_PLAYED_RECORDS}))"
ARTIST_COUNT_SQL = """
SELECT count(*) AS n FROM (SELECT DISTINCT artist_id, artist_name FROM song_records WHERE artist_id IS NOT NULL)
"""
MULTI_NAME_SQL = """
SELECT artist_id, count(DISTINCT artist_name) AS names FROM song_records
GROUP BY artist_id HAVING count(DISTINCT artist_name) > 1
"""
TOP_MULTI_NAME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY names DESC, artist_id ASC NULLS LAST) AS INTEGER) AS rank,
       artist_id, names, (SELECT count(*) FROM ({MULTI_NAME_SQL})) AS total
FROM ({MULTI_NAME_SQL}) QUALIFY rank <= 10
"""
ALIASES_SQL = f"""
SELECT DISTINCT artist_id, artist_name FROM song_records
WHERE artist_id IN (SELECT artist_id FROM ({MULTI_NAME_SQL}) WHERE artist_id IS NOT NULL)
"""
