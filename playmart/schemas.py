"""Schemas of the two raw sources and of the five lake tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The ten declared fields of a song file, in the catalog's own order.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# The activity log's fields, named as the app writes them. Epochs are ms.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.LongType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.LongType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Columns of a log event without the file it was delivered in.
EVENT_COLUMNS = [f.name for f in LOG_SCHEMA.fields if f.name != "source_file"]


@dataclass(frozen=True)
class LakeTable:
    """One output table: schema in column order, grain and folder layout."""

    name: str
    schema: T.StructType
    grain: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    # "hash": one writer per folder, for many small folders;
    # "rebalance": folders split into evenly sized files, for few large ones.
    clustering: str = "rebalance"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SONGS = LakeTable(
    "songs",
    T.StructType(
        [
            T.StructField("song_id", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("artist_id", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("duration", T.DoubleType()),
        ]
    ),
    grain=("song_id",),
    partition_by=("year", "artist_id"),
    clustering="hash",
)

ARTISTS = LakeTable(
    "artists",
    T.StructType(
        [
            T.StructField("artist_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ]
    ),
    grain=("artist_id", "name"),
)

USERS = LakeTable(
    "users",
    T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("level", T.StringType()),
        ]
    ),
    grain=("user_id",),
)

TIME = LakeTable(
    "time",
    T.StructType(
        [
            T.StructField("start_time", T.TimestampType()),
            T.StructField("hour", T.IntegerType()),
            T.StructField("day", T.IntegerType()),
            T.StructField("week", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("weekday", T.StringType()),
        ]
    ),
    grain=("start_time",),
    partition_by=("year", "month"),
)

SONGPLAYS = LakeTable(
    "songplays",
    T.StructType(
        [
            T.StructField("songplay_id", T.LongType()),
            T.StructField("start_time", T.TimestampType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("level", T.StringType()),
            T.StructField("song_id", T.StringType()),
            T.StructField("artist_id", T.StringType()),
            T.StructField("session_id", T.LongType()),
            T.StructField("location", T.StringType()),
            T.StructField("user_agent", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
        ]
    ),
    grain=("start_time", "user_id", "session_id"),
    partition_by=("year", "month"),
)

LAKE_TABLES = {t.name: t for t in (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)}

# Tables for analysis that a lake may hold besides the five above.
USERS_HISTORY = LakeTable(
    "users_history",
    T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("level", T.StringType()),
            T.StructField("valid_from", T.TimestampType()),
            T.StructField("valid_to", T.TimestampType()),
            T.StructField("plays", T.LongType()),
        ]
    ),
    grain=("user_id", "valid_from"),
)

SONGPLAYS_WIDE = LakeTable(
    "songplays_wide",
    T.StructType(
        [
            T.StructField("start_time", T.TimestampType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("session_id", T.LongType()),
            T.StructField("level", T.StringType()),
            T.StructField("song_id", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("duration", T.DoubleType()),
            T.StructField("release_year", T.IntegerType()),
            T.StructField("artist_id", T.StringType()),
            T.StructField("artist_name", T.StringType()),
            T.StructField("artist_location", T.StringType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("hour", T.IntegerType()),
            T.StructField("weekday", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
        ]
    ),
    grain=("start_time", "user_id", "session_id"),
    partition_by=("year", "month"),
)

DAILY_LISTENERS = LakeTable(
    "daily_listeners",
    T.StructType([T.StructField("date", T.DateType()), T.StructField("sketch", T.BinaryType())]),
    grain=("date",),
)
