"""Finding the catalog titles that misspelt plays mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import session
from playmart.functions.predicates import normal_form
from playmart.operators.spelling import close_texts
from playmart.plans.star import plays
from playmart.sources import tables


def misspelt_songs(staged: DataFrame, catalog: DataFrame, edits: int = 2) -> DataFrame:
    """(song, title, distance, plays) for played songs that equal no title but are close to one.

    Case and white space at the ends are ignored. The nearest title wins, at
    ties the least. Every distinct song is compared once, however often it was
    played.
    """
    songs = staged.groupBy(normal_form("song").alias("text")).agg(F.count(F.lit(1)).alias("plays")).where("text != ''")
    titles = catalog.select(normal_form("title").alias("text")).where("text != ''").distinct()
    unknown = songs.join(titles, "text", "left_anti")
    nearest = close_texts(unknown.select("text"), titles, edits).groupBy("text").agg(F.min(F.struct("distance", "other")).alias("best"))
    return nearest.join(unknown, "text").select(F.col("text").alias("song"), F.col("best.other").alias("title"), "best.distance", "plays")


def misspelt_song_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played songs that no title equals, with the nearest title up to two characters away."""
    session.prepare(spark)
    return misspelt_songs(plays(tables.listen_events(spark, tables_dir)), tables.catalog(spark, tables_dir))
