"""How users move through the app: page sequences that many sessions go through."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import session
from playmart.functions.predicates import all_present, known_user
from playmart.operators.sessions import previous_values
from playmart.sources import tables

ANY_LENGTH = 2**31 - 1


def session_paths(log: DataFrame) -> DataFrame:
    """(userId, sessionId, path): the pages of every session in order, neighbours with the same page as one.

    Events without a user, a time, a session or a page are left out. Most events
    of a session repeat the page before, and go before the rest is gathered.
    """
    seen = log.where(known_user() & all_present("ts", "sessionId", "page")).select("userId", "sessionId", "ts", "itemInSession", "page")
    steps = previous_values(seen, ["userId", "sessionId"], "ts", ["itemInSession", "page"], ["page"])
    step = F.struct("ts", F.isnull("itemInSession"), "itemInSession", "page")
    moves = steps.where("prev_page IS NULL OR prev_page != page").groupBy("userId", "sessionId").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    return moves.select("userId", "sessionId", F.col("steps.page").alias("path"))


def frequent_sequences(paths: DataFrame, share: float) -> DataFrame:
    """(pages, sessions, share) for every sequence of pages that at least ``share`` of the paths contain.

    Other pages may stand between those of a sequence. Sequences grow page by
    page, each only within the paths that contain it so far.
    """
    session.ensure_checkpoint_dir(paths.sparkSession)
    sequences = paths.select(F.transform("path", lambda page: F.array(page)).alias("sequence")).checkpoint()
    total = sequences.count()
    needed = max(1, math.ceil(Fraction(str(share)) * total))
    # Half a session less than needed, so that rounding can't ask for one more.
    miner = PrefixSpan(minSupport=(needed - 0.5) / max(total, 1), maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(sequences)
    return found.select(F.flatten("sequence").alias("pages"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(total)).alias("share"))


def frequent_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page sequences that at least a tenth of all sessions go through."""
    session.prepare(spark)
    return frequent_sequences(session_paths(tables.listen_events(spark, tables_dir)), 0.1)
