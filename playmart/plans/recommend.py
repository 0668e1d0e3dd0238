"""Songs that a listener hasn't played yet and may like, learned from what all listeners played.

A matrix factorisation describes every listener and song by a few tastes. For
each taste all songs are ranked once. A listener who played n songs needs no more
than the first n + 10 songs of each ranking to find ten new ones, so the songs
scored for all listeners grow with the plays, not with listeners times songs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import session
from playmart.functions.predicates import all_present, known_user
from playmart.operators.ids import ranked
from playmart.operators.topk import top_k_per_group
from playmart.plans.star import plays
from playmart.sources import tables

LEARN_BEFORE = datetime(2019, 1, 1, tzinfo=timezone.utc)
SONGS_PER_USER = 10
TASTES = 8
SONGS_PER_BLOCK = 32


def recommended_songs(staged: DataFrame, n: int = SONGS_PER_USER) -> DataFrame:
    """(userId, rank, song, artist, score): the ``n`` best songs for every listener that the listener has not played.

    Plays without a user, song or artist are left out. Where fewer than ``n``
    songs are new to a listener, all of them are returned.
    """
    session.ensure_checkpoint_dir(staged.sparkSession)
    known = staged.where(known_user() & all_present("song", "artist"))
    counts = known.groupBy("userId", "song", "artist").agg(F.count(F.lit(1)).alias("plays")).checkpoint()
    users = ranked(counts.groupBy("userId").agg(F.count(F.lit(1)).alias("played")), [], ["userId"], "user")
    songs = ranked(counts.select("song", "artist").distinct(), [], ["song", "artist"], "item")
    heard = counts.join(users, "userId").join(songs, ["song", "artist"]).select(F.col("user").cast("int"), F.col("item").cast("int"), "plays").checkpoint()
    if heard.isEmpty():
        return counts.select("userId", F.lit(1).alias("rank"), "song", "artist", F.lit(0.0).alias("score"))

    model = ALS(rank=TASTES, implicitPrefs=True, nonnegative=True, userCol="user", itemCol="item", ratingCol="plays", seed=1).fit(heard)
    tastes = model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("song_tastes"))
    rankings = ranked(tastes.select("item", "song_tastes", F.posexplode("song_tastes").alias("taste", "strength")), ["taste"], [F.desc("strength"), "item"], "place")
    blocks = rankings.groupBy("taste", F.floor(F.col("place") / SONGS_PER_BLOCK).alias("block")).agg(F.collect_list(F.struct("item", "song_tastes")).alias("songs")).checkpoint()

    last = F.floor((F.col("played") + n - 1) / SONGS_PER_BLOCK)
    asked = (
        users.join(model.userFactors, F.col("user") == F.col("id"))
        .select("user", "features", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(TASTES - 1))).alias("taste"))
    )
    score = sum((F.col("features")[i].cast("double") * F.col("of.song_tastes")[i] for i in range(TASTES)), F.lit(0.0))
    scored = asked.join(blocks, ["taste", "block"]).select("user", "features", F.explode("songs").alias("of")).select("user", "of.item", score.alias("score"), F.lit(False).alias("heard"))
    # One aggregate joins a song's places in several rankings and leaves out what was played.
    both = scored.union(heard.select("user", "item", F.lit(0.0), F.lit(True)))
    new = both.groupBy("user", "item").agg(F.max("score").alias("score"), F.max("heard").alias("heard")).where("NOT heard")
    best = top_k_per_group(new.select("user", "item", "score"), ["user"], n, [F.desc("score"), F.asc("item")])
    return best.join(users, "user").join(songs, "item").select("userId", "rank", "song", "artist", "score")


def song_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new songs for every listener, learned from the plays before 2019."""
    session.prepare(spark)
    staged = plays(tables.listen_events(spark, tables_dir))
    return recommended_songs(staged.where(F.col("start_time") < F.lit(LEARN_BEFORE)))
