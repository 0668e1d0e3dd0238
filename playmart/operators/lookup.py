"""Catalog lookups: matching reported titles and names to catalog IDs.

Joins compare strings exactly; NULL keys never match. Lookup tables are
reduced to one row per key before joining, so a title or name shared by many
catalog rows never multiplies play rows. No side is forced to broadcast: the
catalog can be large, and adaptive execution broadcasts a side only when its
measured size allows, and splits skewed (hit-song) partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.dedup import keep_first


def catalog_pairs(catalog: DataFrame) -> DataFrame:
    """Distinct (title, artist_name) pairs of the catalog, both non-NULL."""
    return (
        catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select("title", "artist_name")
        .distinct()
    )


def pair_matched(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays whose (song, artist) equals (title, artist_name) of one catalog row."""
    pairs = catalog_pairs(catalog)
    return plays.join(
        pairs,
        (plays["song"] == pairs["title"]) & (plays["artist"] == pairs["artist_name"]),
        "left_semi",
    )


def pair_unmatched(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays with no pair match (a NULL song or artist never matches)."""
    pairs = catalog_pairs(catalog)
    return plays.join(
        pairs,
        (plays["song"] == pairs["title"]) & (plays["artist"] == pairs["artist_name"]),
        "left_anti",
    )


def records_played(catalog: DataFrame, plays: DataFrame) -> DataFrame:
    """Catalog rows whose (title, artist_name) some play reported."""
    reported = (
        plays.where(F.col("song").isNotNull() & F.col("artist").isNotNull())
        .select("song", "artist")
        .distinct()
    )
    return catalog.join(
        reported,
        (catalog["title"] == reported["song"]) & (catalog["artist_name"] == reported["artist"]),
        "left_semi",
    )


def least_id_by(dim: DataFrame, key: str, id_col: str) -> DataFrame:
    """One row per non-NULL ``key``: the least ``id_col`` (NULLs last)."""
    return keep_first(dim.where(F.col(key).isNotNull()), [key], [id_col], [id_col])
