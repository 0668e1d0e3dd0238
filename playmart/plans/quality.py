"""Data-quality checks on the raw log and catalog.

Copies, re-deliveries, late files, missing values, spelling variants,
conflicting records and ambiguous names. All are grouped aggregates (NULL
groups with NULL) planned with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import session
from playmart.functions.predicates import is_blank, is_play, known_user, normal_form
from playmart.functions.time import epoch_ms_to_timestamp, file_date, utc_date
from playmart.operators.components import connected_components
from playmart.plans.star import plays
from playmart.schemas import EVENT_COLUMNS
from playmart.sources import tables

STRING_TYPES = ("string",)
NUMERIC_TYPES = ("integer", "long", "double", "float", "short", "byte")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.listen_events(spark, tables_dir)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.song_records(spark, tables_dir)


def _count() -> F.Column:
    return F.count(F.lit(1))


# ------------------------------------------------------------------- log

def duplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated identically (every column, the file included)."""
    log = _log(spark, tables_dir)
    return (
        log.groupBy(*log.columns).agg(_count().alias("copies")).where(F.col("copies") > 1)
        .select("source_file", "ts", "userId", "sessionId", "itemInSession", "page", "copies")
    )


def redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events (all columns but the file) delivered in two or more files."""
    log = _log(spark, tables_dir)
    return (
        log.groupBy(*EVENT_COLUMNS)
        .agg(
            F.count_distinct("source_file").alias("files"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .where(F.col("files") > 1)
        .select("ts", "userId", "sessionId", "itemInSession", "files", "first_file", "last_file")
    )


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose file is dated after the event's day, by file date and delay."""
    log = _log(spark, tables_dir).where(F.col("ts").isNotNull())
    dated = log.select(
        file_date("source_file").alias("file_date"),
        utc_date(epoch_ms_to_timestamp("ts")).alias("_event_date"),
    )
    return (
        dated.where(F.col("file_date") > F.col("_event_date"))
        .groupBy("file_date", F.datediff("file_date", "_event_date").cast("int").alias("lag_days"))
        .agg(_count().alias("lines"))
    )


def file_inventory(log: DataFrame) -> DataFrame:
    """Per source file: its date, lines, plays, time range and users."""
    return log.groupBy("source_file").agg(
        F.first(file_date("source_file")).alias("file_date"),
        _count().alias("lines"),
        F.count(F.when(is_play(), 1)).alias("plays"),
        epoch_ms_to_timestamp(F.min("ts")).alias("min_ts"),
        epoch_ms_to_timestamp(F.max("ts")).alias("max_ts"),
        F.count_distinct("userId").alias("users"),
    )


def log_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_inventory(_log(spark, tables_dir))


def user_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User IDs whose plays carry more than one (firstName, lastName, gender)."""
    staged = plays(_log(spark, tables_dir)).where(known_user())
    identities = staged.select("userId", "firstName", "lastName", "gender").distinct()
    return identities.groupBy("userId").agg(_count().alias("identities")).where(F.col("identities") > 1)


def session_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir).where(known_user())
    return (
        log.groupBy("sessionId")
        .agg(F.count_distinct("userId").alias("users"), _count().alias("events"))
        .where(F.col("users") > 1)
    )


def null_profile(df: DataFrame, with_zeros: bool) -> DataFrame:
    """One row per column: NULLs, blank strings (and numeric zeros), row count.

    A single aggregate computes every figure in one pass; the result is
    unpivoted into rows.
    """
    aggs = [_count().alias("_rows")]
    for f in df.schema.fields:
        kind = f.dataType.typeName()
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"{f.name}__nulls"))
        blank = F.count(F.when(is_blank(f.name), 1)) if kind in STRING_TYPES else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"{f.name}__empties"))
        if with_zeros:
            zero = F.count(F.when(F.col(f.name) == 0, 1)) if kind in NUMERIC_TYPES else F.lit(0).cast("bigint")
            aggs.append(zero.alias(f"{f.name}__zeros"))
    wide = df.agg(*aggs)
    measures = ["nulls", "empties"] + (["zeros"] if with_zeros else [])
    per_column = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            *[F.col(f"{f.name}__{m}").alias(m) for m in measures],
            F.col("_rows").alias("rows"),
        )
        for f in df.schema.fields
    ]
    return wide.select(F.explode(F.array(*per_column)).alias("_c")).select("_c.*")


def log_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(_log(spark, tables_dir), with_zeros=False)


def page_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page values that differ from another value only in case or outer spaces."""
    log = _log(spark, tables_dir)
    counts = log.groupBy("page").agg(_count().alias("rows")).withColumn("normal_form", normal_form("page"))
    shared = (
        counts.groupBy("normal_form").agg(_count().alias("_spellings")).where(F.col("_spellings") > 1)
    )
    return counts.join(shared, "normal_form", "left_semi").select("page", "normal_form", "rows")


# --------------------------------------------------------------- catalog

def catalog_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(_catalog(spark, tables_dir), with_zeros=True)


def conflicting_song_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song IDs whose records disagree on title, artist, year or duration."""
    catalog = _catalog(spark, tables_dir).where(F.col("song_id").isNotNull())
    versions = catalog.groupBy("song_id", "title", "artist_id", "year", "duration").agg(_count().alias("_n"))
    return (
        versions.groupBy("song_id")
        .agg(_count().alias("versions"), F.sum("_n").alias("records"))
        .where(F.col("versions") > 1)
    )


def shared_song_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = _catalog(spark, tables_dir).where(F.col("title").isNotNull() & F.col("song_id").isNotNull())
    return (
        catalog.groupBy("title")
        .agg(F.count_distinct("song_id").alias("song_ids"), F.count_distinct("artist_id").alias("artists"))
        .where(F.col("song_ids") > 1)
    )


def artist_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = _catalog(spark, tables_dir).where(F.col("artist_name").isNotNull() & F.col("artist_id").isNotNull())
    return (
        catalog.groupBy("artist_name")
        .agg(F.count_distinct("artist_id").alias("artist_ids"))
        .where(F.col("artist_ids") > 1)
    )


def artist_alias_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist IDs linked through shared names, grouped transitively."""
    catalog = _catalog(spark, tables_dir).where(F.col("artist_id").isNotNull())
    ids = catalog.select("artist_id").distinct()
    links = catalog.where(F.col("artist_name").isNotNull()).select("artist_id", "artist_name")
    labels = connected_components(links, "artist_id", "artist_name", "cluster_id")
    clustered = ids.join(labels, "artist_id", "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", "artist_id")
    )
    sizes = clustered.groupBy("cluster_id").agg(_count().alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select("artist_id", "cluster_id", "cluster_size")


def songs_by_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = _catalog(spark, tables_dir).where(F.col("song_id").isNotNull())
    return catalog.select("year", "song_id").distinct().groupBy("year").agg(_count().alias("songs"))


# ------------------------------------------------------------ SQL oracles

_ALL_LOG = ", ".join(["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                      "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
                      "userAgent", "userId"])

DUPLICATE_LINES_SQL = f"""
SELECT source_file, ts, userId, sessionId, itemInSession, page, count(*) AS copies
FROM listen_events GROUP BY {_ALL_LOG}, source_file HAVING count(*) > 1
"""
REDELIVERED_SQL = f"""
SELECT ts, userId, sessionId, itemInSession, count(DISTINCT source_file) AS files,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM listen_events GROUP BY {_ALL_LOG} HAVING count(DISTINCT source_file) > 1
"""
_FILE_DATE = "CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)"
LATE_LINES_SQL = f"""
SELECT file_date, CAST(date_diff('day', event_date, file_date) AS INTEGER) AS lag_days, count(*) AS lines
FROM (SELECT {_FILE_DATE} AS file_date, CAST(make_timestamp(ts * 1000) AS DATE) AS event_date
      FROM listen_events WHERE ts IS NOT NULL)
WHERE file_date > event_date GROUP BY 1, 2
"""
FILE_INVENTORY_SQL = f"""
SELECT source_file, any_value({_FILE_DATE}) AS file_date, count(*) AS lines,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       make_timestamp(min(ts) * 1000) AS min_ts, make_timestamp(max(ts) * 1000) AS max_ts,
       count(DISTINCT userId) AS users
FROM listen_events GROUP BY source_file
"""
ATTRIBUTE_CONFLICTS_SQL = """
SELECT userId, count(*) AS identities FROM (
  SELECT DISTINCT userId, firstName, lastName, gender FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> '')
GROUP BY 1 HAVING count(*) > 1
"""
SESSION_COLLISIONS_SQL = """
SELECT sessionId, count(DISTINCT userId) AS users, count(*) AS events FROM listen_events
WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1 HAVING count(DISTINCT userId) > 1
"""
PAGE_VARIANTS_SQL = """
WITH c AS (SELECT page, lower(trim(page)) AS normal_form, count(*) AS rows FROM listen_events GROUP BY 1)
SELECT page, normal_form, rows FROM c
WHERE normal_form IN (SELECT normal_form FROM c GROUP BY 1 HAVING count(*) > 1)
"""
CONFLICTING_SONGS_SQL = """
SELECT song_id, count(*) AS versions, sum(n) AS records FROM (
  SELECT song_id, title, artist_id, year, duration, count(*) AS n FROM song_records
  WHERE song_id IS NOT NULL GROUP BY ALL)
GROUP BY song_id HAVING count(*) > 1
"""
SHARED_TITLES_SQL = """
SELECT title, count(DISTINCT song_id) AS song_ids, count(DISTINCT artist_id) AS artists FROM song_records
WHERE title IS NOT NULL AND song_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT song_id) > 1
"""
NAME_COLLISIONS_SQL = """
SELECT artist_name, count(DISTINCT artist_id) AS artist_ids FROM song_records
WHERE artist_name IS NOT NULL AND artist_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT artist_id) > 1
"""
RELEASE_YEAR_SQL = """
SELECT year, count(DISTINCT song_id) AS songs FROM song_records WHERE song_id IS NOT NULL GROUP BY 1
"""


def _null_profile_sql(table: str, columns: list[tuple[str, str]], with_zeros: bool) -> str:
    parts = []
    for name, kind in columns:
        empties = f"count(*) FILTER (WHERE trim({name}) = '')" if kind == "string" else "0"
        zeros = f"count(*) FILTER (WHERE {name} = 0)" if kind == "number" else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
            f"CAST({empties} AS BIGINT) AS empties, "
            + (f"CAST({zeros} AS BIGINT) AS zeros, " if with_zeros else "")
            + f"count(*) AS rows FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


LOG_NULL_PROFILE_SQL = _null_profile_sql(
    "listen_events",
    [(c, "string" if c in {"artist", "auth", "firstName", "gender", "lastName", "level", "location", "method",
                           "page", "song", "userAgent", "userId", "source_file"} else "number")
     for c in ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
               "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent",
               "userId", "source_file"]],
    with_zeros=False,
)
CATALOG_NULL_PROFILE_SQL = _null_profile_sql(
    "song_records",
    [("file_path", "string"), ("song_id", "string"), ("num_songs", "number"), ("artist_id", "string"),
     ("artist_latitude", "number"), ("artist_longitude", "number"), ("artist_location", "string"),
     ("artist_name", "string"), ("title", "string"), ("duration", "number"), ("year", "number")],
    with_zeros=True,
)
