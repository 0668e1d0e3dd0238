"""The star schema: staged plays, four dimensions and the songplays fact.

Deduplication keeps the least row in a fixed order with NULLs last (see
``operators.dedup``), so every table is reproducible:

=========  ============================  ===========================================
table      one row per                   survivor order
=========  ============================  ===========================================
songs      song_id                       title, artist_id, year, duration
artists    artist_id, name               location, latitude, longitude
users      user_id                       ts DESC, level, first_name, last_name, gender
songplays  start_time, user_id,          song_id, artist_id, level, location,
           session_id                    user_agent
=========  ============================  ===========================================

NULL is a key value throughout: all catalog records without a song_id give one
songs row. The users row carries the attributes of the user's latest play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import session
from playmart.functions.predicates import is_play, normal_form
from playmart.functions.time import calendar_columns, epoch_ms_to_timestamp
from playmart.operators.dedup import keep_first
from playmart.operators.ids import dense_ids
from playmart.operators.lookup import least_id_by
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.sources import tables

STAGE_COLUMNS = [
    "userId", "firstName", "lastName", "gender", "level", "sessionId",
    "location", "userAgent", "song", "artist", "ts",
]


# ---------------------------------------------------------------- builders

def plays(log: DataFrame) -> DataFrame:
    """Song plays: page exactly 'NextSong' with a time; adds ``start_time``.

    Every log column is kept (callers select what they need; Catalyst prunes
    the rest from the scan). Plays without ``ts`` are dropped, not failed.
    """
    return log.where(is_play() & F.col("ts").isNotNull()).withColumn(
        "start_time", epoch_ms_to_timestamp("ts")
    )


def stage_plays(log: DataFrame) -> DataFrame:
    """Staged plays with the log's own column names plus ``start_time``."""
    return plays(log).select(*STAGE_COLUMNS, "start_time")


def build_songs(catalog: DataFrame) -> DataFrame:
    return keep_first(
        catalog, ["song_id"], ["title", "artist_id", "year", "duration"],
        ["title", "artist_id", "year", "duration"],
    ).select(*SONGS.columns)


def build_artists(catalog: DataFrame) -> DataFrame:
    renamed = catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return keep_first(
        renamed, ["artist_id", "name"], ["location", "latitude", "longitude"],
    ).select(*ARTISTS.columns)


def build_users(staged: DataFrame) -> DataFrame:
    renamed = staged.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level", "ts",
    )
    return keep_first(
        renamed, ["user_id"],
        [("ts", False), "level", "first_name", "last_name", "gender"],
        ["first_name", "last_name", "gender", "level"],
    ).select(*USERS.columns)


def build_time(staged: DataFrame) -> DataFrame:
    """One row per distinct play instant, with its UTC calendar parts."""
    return (
        staged.select("start_time").distinct()
        .withColumns(calendar_columns("start_time"))
        .select(*TIME.columns)
    )


def _resolved_independent(staged: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    # Reducing each lookup to its least ID per title / name first gives the
    # same survivors as joining every candidate and deduplicating afterwards,
    # without multiplying rows on common titles or names.
    song_by_title = least_id_by(songs, "title", "song_id")
    artist_by_name = least_id_by(artists, "name", "artist_id")
    return (
        staged.join(song_by_title, staged["song"] == song_by_title["title"])
        .join(artist_by_name, staged["artist"] == artist_by_name["name"])
    )


def _resolved_paired(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    pairs = keep_first(
        catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()),
        ["title", "artist_name"], ["song_id", "artist_id"], ["song_id", "artist_id"],
    )
    return staged.join(
        pairs, (staged["song"] == pairs["title"]) & (staged["artist"] == pairs["artist_name"])
    )


def _resolved_by_spelling(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    spelled = catalog.select(normal_form("title").alias("_title"), normal_form("artist_name").alias("_name"), "song_id", "artist_id")
    pairs = keep_first(
        spelled.where("_title IS NOT NULL AND _name IS NOT NULL"),
        ["_title", "_name"], ["song_id", "artist_id"], ["song_id", "artist_id"],
    )
    return staged.join(pairs, (normal_form("song") == pairs["_title"]) & (normal_form("artist") == pairs["_name"]))


def build_songplays(
    staged: DataFrame,
    songs: DataFrame | None = None,
    artists: DataFrame | None = None,
    match: str = "independent",
    catalog: DataFrame | None = None,
    ids: str = "dense",
) -> DataFrame:
    """The fact: plays resolved to catalog IDs, one row per grain.

    ``match="independent"`` looks the title up in ``songs`` and the artist
    name in ``artists`` separately (they may come from different records);
    ``match="paired"`` needs one ``catalog`` record carrying both;
    ``match="spelling"`` is the same but ignores case and outer white space.
    ``ids="dense"`` numbers rows 1..N in grain order; ``ids="fast"`` uses
    ``monotonically_increasing_id`` (unique, not dense, no extra shuffle).
    """
    if match == "independent":
        resolved = _resolved_independent(staged, songs, artists)
    elif match == "paired":
        resolved = _resolved_paired(staged, catalog)
    elif match == "spelling":
        resolved = _resolved_by_spelling(staged, catalog)
    else:
        raise ValueError(f"unknown match mode: {match}")
    facts = resolved.select(
        "start_time",
        F.col("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    facts = keep_first(
        facts, list(SONGPLAYS.grain),
        ["song_id", "artist_id", "level", "location", "user_agent"],
    )
    if ids == "dense":
        facts = dense_ids(facts, "start_time", ["user_id", "session_id"], "songplay_id")
    elif ids == "fast":
        facts = facts.withColumn("songplay_id", F.monotonically_increasing_id())
    else:
        raise ValueError(f"unknown id mode: {ids}")
    return facts.withColumns(
        {"year": F.year("start_time"), "month": F.month("start_time")}
    ).select(*SONGPLAYS.columns)


def one_artist_per_id(artists: DataFrame) -> DataFrame:
    """Artists reduced to one row per non-NULL ID, with its count of names."""
    known = artists.where(F.col("artist_id").isNotNull())
    first = keep_first(known, ["artist_id"], ["name", "location", "latitude", "longitude"])
    names = known.groupBy("artist_id").agg(F.count_distinct("name").alias("names"))
    return first.join(names, "artist_id").select(
        "artist_id", "name", "location", "latitude", "longitude", "names"
    )


def month_level_counts(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy("year", "month", "level").agg(F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------- runnables

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return tables.catalog(spark, tables_dir), tables.listen_events(spark, tables_dir)


def staged_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song-play events of the log with their UTC start time."""
    _, log = _inputs(spark, tables_dir)
    return stage_plays(log)


def dim_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, _ = _inputs(spark, tables_dir)
    return build_songs(catalog)


def dim_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, _ = _inputs(spark, tables_dir)
    return build_artists(catalog)


def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, log = _inputs(spark, tables_dir)
    return build_users(plays(log))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, log = _inputs(spark, tables_dir)
    return build_time(plays(log))


def fact_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, tables_dir)
    return build_songplays(plays(log), build_songs(catalog), build_artists(catalog))


def fact_songplays_paired(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, log = _inputs(spark, tables_dir)
    return build_songplays(plays(log), match="paired", catalog=catalog)


def songplay_dense_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_songplays(spark, tables_dir).select("start_time", "user_id", "session_id", "songplay_id")


def artists_one_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, _ = _inputs(spark, tables_dir)
    return one_artist_per_id(build_artists(catalog))


def plays_by_month_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog-matched plays per year, month and subscription level."""
    catalog, log = _inputs(spark, tables_dir)
    return month_level_counts(build_songplays(plays(log), build_songs(catalog), build_artists(catalog), ids="fast"))


# ------------------------------------------------------------ SQL oracles

STAGED_PLAYS_SQL = """
SELECT userId, firstName, lastName, gender, level, sessionId, location, userAgent,
       song, artist, ts, make_timestamp(ts * 1000) AS start_time
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL
"""

SONGS_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title ASC NULLS LAST,
      artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST) AS rn
  FROM song_records) WHERE rn = 1
"""

ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id, artist_name ORDER BY
      artist_location ASC NULLS LAST, artist_latitude ASC NULLS LAST,
      artist_longitude ASC NULLS LAST) AS rn
  FROM song_records) WHERE rn = 1
"""

USERS_SQL = f"""
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, level ASC NULLS LAST,
      firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST) AS rn
  FROM ({STAGED_PLAYS_SQL})) WHERE rn = 1
"""

TIME_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(week(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       strftime(start_time, '%a') AS weekday
FROM (SELECT DISTINCT start_time FROM ({STAGED_PLAYS_SQL}))
"""

_FACT_TAIL = """
d AS (
  SELECT *, row_number() OVER (PARTITION BY start_time, user_id, session_id ORDER BY
      song_id ASC NULLS LAST, artist_id ASC NULLS LAST, level ASC NULLS LAST,
      location ASC NULLS LAST, user_agent ASC NULLS LAST) AS rn
  FROM j)
SELECT CAST(row_number() OVER (ORDER BY start_time, user_id ASC NULLS LAST,
           session_id ASC NULLS LAST) AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
FROM d WHERE rn = 1
"""

SONGPLAYS_SQL = f"""
WITH p AS ({STAGED_PLAYS_SQL}), s AS ({SONGS_SQL}), a AS ({ARTISTS_SQL}),
j AS (
  SELECT p.start_time, p.userId AS user_id, p.level, s.song_id, a.artist_id,
         p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM p JOIN s ON p.song = s.title JOIN a ON p.artist = a.name),
{_FACT_TAIL}
"""

SONGPLAYS_PAIRED_SQL = f"""
WITH p AS ({STAGED_PLAYS_SQL}),
j AS (
  SELECT p.start_time, p.userId AS user_id, p.level, c.song_id, c.artist_id,
         p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM p JOIN song_records c ON p.song = c.title AND p.artist = c.artist_name),
{_FACT_TAIL}
"""

SONGPLAY_IDS_SQL = f"""
SELECT start_time, user_id, session_id, songplay_id FROM ({SONGPLAYS_SQL})
"""

ARTISTS_ONE_PER_ID_SQL = f"""
WITH a AS ({ARTISTS_SQL}),
f AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY name ASC NULLS LAST,
        location ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
      FROM a WHERE artist_id IS NOT NULL),
n AS (SELECT artist_id, count(DISTINCT name) AS names FROM a WHERE artist_id IS NOT NULL GROUP BY 1)
SELECT f.artist_id, f.name, f.location, f.latitude, f.longitude, n.names
FROM f JOIN n USING (artist_id) WHERE rn = 1
"""

MONTH_LEVEL_SQL = f"""
SELECT year, month, level, count(*) AS n FROM ({SONGPLAYS_SQL}) GROUP BY 1, 2, 3
"""
