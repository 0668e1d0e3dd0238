"""Listening reports over the staged plays: popularity, reach, time of day,
sessions, retention and funnels.

Every report is an aggregate. Where a report needs per-user order (sessions,
level changes, repeats) it uses the bucketed operators in
``operators.sessions`` so that a heavy user's history is split across tasks.
Where a report joins plays to the catalog it aggregates the plays first, so a
hit song reaches the join as one row per group rather than one per play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart import session
from playmart.functions.predicates import all_present, is_play, known_user
from playmart.functions.time import epoch_ms_to_timestamp, utc_date, week_monday
from playmart.operators.dedup import keep_first
from playmart.operators.lookup import catalog_pairs
from playmart.operators.sessions import assign_sessions, previous_values
from playmart.operators.topk import top_k, top_k_per_group
from playmart.plans.star import plays
from playmart.schemas import LOG_SCHEMA
from playmart.sources import tables

INACTIVITY_GAP_MS = 30 * 60 * 1000


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.listen_events(spark, tables_dir)


def _count() -> F.Column:
    return F.count(F.lit(1))


# ------------------------------------------------------------ popularity

def top_songs_by_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most played (song, artist) pairs as reported, and whether the catalog lists them."""
    staged = plays(_log(spark, tables_dir))
    counts = staged.groupBy("song", "artist").agg(_count().alias("plays"))
    best = top_k(counts, 10, [F.desc("plays"), F.asc_nulls_last("song"), F.asc_nulls_last("artist")])
    pairs = catalog_pairs(tables.song_records(spark, tables_dir))
    # ``best`` has at most ten rows: a proven bound, so broadcasting it is safe.
    listed = pairs.join(
        F.broadcast(best.select("song", "artist")),
        (pairs["title"] == F.col("song")) & (pairs["artist_name"] == F.col("artist")),
        "left_semi",
    ).select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.lit(True).alias("_in"))
    return best.join(listed, ["song", "artist"], "left").select(
        "rank", "song", "artist", "plays", F.coalesce("_in", F.lit(False)).alias("in_catalog")
    )


def top_artists_by_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = plays(_log(spark, tables_dir)).where(F.col("artist").isNotNull())
    counts = staged.groupBy("artist").agg(
        _count().alias("plays"), F.count_distinct("userId").alias("listeners")
    )
    return top_k(counts, 10, [F.desc("plays"), F.asc("artist")]).select("rank", "artist", "plays", "listeners")


def top_songs_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = plays(_log(spark, tables_dir)).where(F.col("song").isNotNull())
    counts = staged.groupBy(
        F.year("start_time").alias("year"), F.month("start_time").alias("month"), "song", "artist"
    ).agg(_count().alias("plays"))
    ranked = top_k_per_group(
        counts, ["year", "month"], 5, [F.desc("plays"), F.asc_nulls_last("song"), F.asc_nulls_last("artist")]
    )
    return ranked.select("year", "month", "rank", "song", "artist", "plays")


def unlisted_songs_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most played reported titles that no catalog record carries."""
    staged = plays(_log(spark, tables_dir)).where(F.col("song").isNotNull())
    titles = tables.song_records(spark, tables_dir).where(F.col("title").isNotNull()).select("title").distinct()
    per_pair = staged.groupBy("song", "artist").agg(_count().alias("n"))
    unlisted = per_pair.join(titles, per_pair["song"] == titles["title"], "left_anti")
    counts = unlisted.groupBy("song").agg(F.sum("n").alias("plays"), F.count("artist").alias("artists"))
    return top_k(counts, 20, [F.desc("plays"), F.asc("song")]).select("rank", "song", "plays", "artists")


def companions(played: DataFrame, k: int) -> DataFrame:
    """(id, other, sessions) for every song id and others, all that can be among its ``k`` best included.

    ``played`` has one row per userId, sessionId and id. An other that a song
    meets in one session only is left out if that session has ``k`` songs with
    lesser ids: each of them comes first. A session's pairs are summed up where
    they arise, each pair once.
    """
    by_id = Window.partitionBy("userId", "sessionId").orderBy("id")
    played = played.withColumn("place", F.row_number().over(by_id)).checkpoint()
    other = played.select(F.col("userId").alias("_user"), F.col("sessionId").alias("_session"), F.col("id").alias("other"), F.col("place").alias("_place"))
    same = (F.col("userId") == F.col("_user")) & F.col("sessionId").eqNullSafe(F.col("_session"))
    # 2: each may be among the other's best; 1: only the lesser id among those of the greater.
    near = F.when(F.col("_place") <= k + 1, 2).when(F.col("place") <= k, 1).otherwise(0)
    pairs = played.join(other, same & (F.col("id") < F.col("other"))).groupBy("id", "other").agg(_count().alias("sessions"), F.max(near).alias("near"))
    ways = F.array(
        F.struct("id", "other", (F.col("near") == 2).alias("_near")),
        F.struct(F.col("other").alias("id"), F.col("id").alias("other"), (F.col("near") >= 1).alias("_near")),
    )
    return pairs.select(F.inline(ways), "sessions").where(F.col("_near") | (F.col("sessions") > 1)).drop("_near")


def played_together(staged: DataFrame, k: int = 10) -> DataFrame:
    """For every song the ``k`` others that most sessions hold with it, ties by name.

    Songs are numbered in the order of their names, so pairs travel as two
    numbers that also settle ties; names are joined back only to the result.
    """
    session.ensure_checkpoint_dir(staged.sparkSession)
    name = ["song", "artist"]
    known = staged.where(all_present(*name) & known_user()).select("userId", "sessionId", *name).distinct()
    songs = known.select(*name).distinct().orderBy(*name).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    both = companions(known.join(songs, name).select("userId", "sessionId", "id"), k)
    best = top_k_per_group(both, ["id"], k, [F.desc("sessions"), F.asc("other")])
    others = songs.select(F.col("id").alias("other"), F.col("song").alias("other_song"), F.col("artist").alias("other_artist"))
    return best.join(songs, "id").join(others, "other").select(*name, "rank", "other_song", "other_artist", "sessions")


def songs_played_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten songs most often played in the same sessions as each song, a base for recommendations."""
    return played_together(plays(_log(spark, tables_dir)))


# ------------------------------------------------------------- reach

def plays_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = plays(_log(spark, tables_dir))
    return staged.groupBy(F.hour("start_time").alias("hour")).agg(
        _count().alias("plays"),
        F.count_distinct(F.when(known_user(), F.col("userId"))).alias("listeners"),
    )


def plays_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = plays(_log(spark, tables_dir))
    return staged.groupBy(F.date_format("start_time", "E").alias("weekday")).agg(_count().alias("plays"))


def plays_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = plays(_log(spark, tables_dir))
    return staged.groupBy("location").agg(_count().alias("plays"), F.count_distinct("userId").alias("listeners"))


def plays_by_user_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = plays(_log(spark, tables_dir))
    return staged.groupBy("userAgent").agg(_count().alias("plays"), F.count_distinct("userId").alias("listeners"))


def daily_listeners(staged: DataFrame) -> DataFrame:
    """Distinct known listeners and plays per UTC date of the play."""
    return (
        staged.where(known_user())
        .groupBy(utc_date("start_time").alias("date"))
        .agg(F.count_distinct("userId").alias("listeners"), _count().alias("plays"))
    )


def daily_active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_listeners(plays(_log(spark, tables_dir)))


def level_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = plays(_log(spark, tables_dir))
    out = staged.groupBy(utc_date("start_time").alias("date")).agg(
        F.count(F.when(F.col("level") == "free", 1)).alias("free_plays"),
        F.count(F.when(F.col("level") == "paid", 1)).alias("paid_plays"),
        F.count(F.when(~F.col("level").isin("free", "paid") | F.col("level").isNull(), 1)).alias("other_plays"),
    )
    known = F.col("free_plays") + F.col("paid_plays")
    return out.withColumn("paid_share", F.when(known > 0, F.col("paid_plays") / known))


def catalog_match_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = plays(_log(spark, tables_dir))
    per_pair = staged.groupBy(utc_date("start_time").alias("date"), "song", "artist").agg(_count().alias("n"))
    pairs = catalog_pairs(tables.song_records(spark, tables_dir)).withColumn("_m", F.lit(True))
    marked = per_pair.join(
        pairs, (per_pair["song"] == pairs["title"]) & (per_pair["artist"] == pairs["artist_name"]), "left"
    )
    return (
        marked.groupBy("date")
        .agg(F.sum("n").alias("plays"), F.sum(F.when(F.col("_m"), F.col("n")).otherwise(0)).alias("matched"))
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


def listening_seconds_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = plays(_log(spark, tables_dir))
    return staged.groupBy(F.date_trunc("hour", "start_time").alias("hour_start")).agg(
        _count().alias("plays"), F.sum("length").alias("seconds")
    )


def error_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir).where(F.col("ts").isNotNull())
    return (
        log.groupBy(utc_date(epoch_ms_to_timestamp("ts")).alias("date"))
        .agg(_count().alias("events"), F.count(F.when(F.col("status") == 404, 1)).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("events"))
    )


# ---------------------------------------------------------- per listener

def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (userId, sessionId): first and last event, events, plays, seconds."""
    log = _log(spark, tables_dir).where(F.col("ts").isNotNull())
    return (
        log.groupBy("userId", "sessionId")
        .agg(
            F.min("ts").alias("_first"), F.max("ts").alias("_last"),
            _count().alias("events"), F.count(F.when(is_play(), 1)).alias("plays"),
        )
        .select(
            "userId", "sessionId",
            epoch_ms_to_timestamp("_first").alias("first_ts"),
            epoch_ms_to_timestamp("_last").alias("last_ts"),
            "events", "plays",
            ((F.col("_last") - F.col("_first")) / 1000.0).alias("seconds"),
        )
    )


def user_listening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = plays(_log(spark, tables_dir)).where(known_user())
    pair = F.when(F.col("song").isNotNull(), F.struct("song", "artist"))
    return staged.groupBy("userId").agg(
        _count().alias("plays"),
        F.count_distinct(pair).alias("songs"),
        F.count_distinct("sessionId").alias("sessions"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )


def _first_plays(staged: DataFrame) -> DataFrame:
    return staged.where(known_user()).groupBy("userId").agg(F.min("start_time").alias("first_play"))


def new_listeners_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = _first_plays(plays(_log(spark, tables_dir)))
    return first.groupBy(utc_date("first_play").alias("date")).agg(_count().alias("new_listeners"))


def listener_churn_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: listeners active in it, and how many of them play nothing in the four weeks after.

    Reduced to one row per listener and active week first; the next active
    week then tells whether the listener came back. Weeks whose four weeks
    aren't over have no churn yet.
    """
    staged = plays(_log(spark, tables_dir)).where(known_user())
    weeks = staged.select("userId", "start_time", week_monday("start_time").alias("week")).groupBy("userId", "week").agg(F.max("start_time").alias("last"))
    following = F.lead("week").over(Window.partitionBy("userId").orderBy("week"))
    gone = F.coalesce(F.datediff("next", "week") > 28, F.lit(True))
    counts = weeks.withColumn("next", following).groupBy("week").agg(_count().alias("active"), F.count_if(gone).alias("gone"))
    latest = F.to_date(F.lit(weeks.agg(F.max("last")).first()[0]))
    churned = F.when(latest >= F.date_add("week", 35), F.col("gone"))
    return counts.select("week", "active", churned.alias("churned"), (churned / F.col("active")).alias("churn_share"))


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort (week of first play) and later week: members active that week."""
    staged = plays(_log(spark, tables_dir)).where(known_user())
    active_weeks = staged.select("userId", week_monday("start_time").alias("week")).distinct()
    cohorts = active_weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    return (
        active_weeks.join(cohorts, "userId")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(_count().alias("active"))
    )


def cancelled_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir).where(F.col("ts").isNotNull() & known_user())
    cancels = (
        log.where(F.col("page") == "Cancellation Confirmation")
        .groupBy("userId").agg(F.min("ts").alias("cancel_ts"))
    )
    until = log.join(cancels, "userId").where(F.col("ts") <= F.col("cancel_ts"))
    latest = F.when(F.col("level").isNotNull(), F.struct((-F.col("ts")).alias("back"), "level"))
    return (
        until.groupBy("userId", "cancel_ts")
        .agg(F.count_if(is_play() & (F.col("ts") < F.col("cancel_ts"))).alias("plays_before"), F.min(latest).alias("latest"))
        .select(
            "userId",
            epoch_ms_to_timestamp("cancel_ts").alias("cancelled_at"),
            "plays_before",
            F.col("latest.level").alias("last_level"),
        )
    )


def upgrade_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who viewed the upgrade page, then submitted, then played as paid."""
    log = _log(spark, tables_dir).where(F.col("ts").isNotNull() & known_user())
    viewers = (
        log.where((F.col("page") == "Upgrade") | (F.col("level") == "paid"))
        .groupBy("userId")
        .agg(
            F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("viewed_ts"),
            F.max(F.when(F.col("level") == "paid", F.col("ts"))).alias("paid_ts"),
        )
        .where(F.col("viewed_ts").isNotNull())
    )
    submits = log.where(F.col("page") == "Submit Upgrade").select("userId", F.col("ts").alias("submit_ts"))
    reached = (
        viewers.join(submits, "userId", "left")
        .groupBy("userId", "paid_ts")
        .agg(F.min(F.when(F.col("submit_ts") >= F.col("viewed_ts"), F.col("submit_ts"))).alias("submit_ts"))
        .agg(
            _count().alias("viewed"),
            F.count("submit_ts").alias("submitted"),
            F.count_if(F.col("paid_ts") > F.col("submit_ts")).alias("paid_after"),
        )
    )
    steps = [F.struct(F.lit(name).alias("step"), F.col(name).alias("users")) for name in reached.columns]
    return reached.select(F.inline(F.array(*steps)))


def back_to_back_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays that repeat the song and artist of the previous play in the session.

    Repeated lines count once. Columns that only tell such lines apart travel as
    a hash, which is compared among lines that agree in all others.
    """
    used = ["userId", "sessionId", "ts", "itemInSession", "song", "artist", "source_file"]
    rest = [c for c in LOG_SCHEMA.fieldNames() if c not in used]
    told_apart = F.xxhash64(*rest, *(F.col(c).isNull() for c in rest)).alias("_rest")
    staged = plays(_log(spark, tables_dir)).where(F.col("song").isNotNull()).select(*used, told_apart)
    with_prev = previous_values(
        staged, ["userId", "sessionId"], "ts", ["itemInSession", "song", "artist", "source_file"],
        ["song", "artist"], distinct=True,
    )
    return with_prev.where(
        F.col("has_previous")
        & F.col("song").eqNullSafe(F.col("prev_song"))
        & F.col("artist").eqNullSafe(F.col("prev_artist"))
    ).select("userId", "sessionId", epoch_ms_to_timestamp("ts").alias("start_time"), "song", "artist")


def user_level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir).where(
        F.col("ts").isNotNull() & F.col("level").isNotNull() & known_user()
    )
    with_prev = previous_values(log, ["userId"], "ts", ["sessionId", "itemInSession", "level"], ["level"])
    return with_prev.where(F.col("has_previous") & (F.col("level") != F.col("prev_level"))).select(
        "userId",
        epoch_ms_to_timestamp("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def inactivity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions split by more than thirty minutes without events, per user."""
    log = _log(spark, tables_dir).where(F.col("ts").isNotNull() & known_user())
    return sessions_by_gap(log)


def sessions_by_gap(events: DataFrame, gap_ms: int = INACTIVITY_GAP_MS) -> DataFrame:
    """Sessions of (userId, ts, page) events; ts non-NULL epoch ms."""
    # Events at the same instant always share a session: count them first, so
    # the ordered pass sees one row per (user, instant).
    instants = events.groupBy("userId", "ts").agg(
        _count().alias("_events"), F.count(F.when(is_play(), 1)).alias("_plays")
    )
    return sessions_from_instants(instants, gap_ms)


def sessions_from_instants(instants: DataFrame, gap_ms: int = INACTIVITY_GAP_MS) -> DataFrame:
    """Sessions from per-(userId, ts) counts ``_events`` and ``_plays``."""
    tagged = assign_sessions(instants, "userId", "ts", gap_ms)
    return tagged.groupBy("userId", "session_start_ms").agg(
        F.max("ts").alias("_end"), F.sum("_events").alias("events"), F.sum("_plays").alias("plays")
    ).select(
        "userId",
        epoch_ms_to_timestamp("session_start_ms").alias("session_start"),
        epoch_ms_to_timestamp("_end").alias("session_end"),
        "events", "plays",
    )


# ------------------------------------------------------------ SQL oracles

PLAYS_SQL = """
SELECT *, make_timestamp(ts * 1000) AS start_time FROM listen_events
WHERE page = 'NextSong' AND ts IS NOT NULL
"""
_KNOWN = "userId IS NOT NULL AND userId <> ''"

TOP_SONGS_SQL = f"""
WITH c AS (SELECT song, artist, count(*) AS plays FROM ({PLAYS_SQL}) GROUP BY ALL),
t AS (SELECT CAST(row_number() OVER (ORDER BY plays DESC, song ASC NULLS LAST, artist ASC NULLS LAST)
             AS INTEGER) AS rank, * FROM c QUALIFY rank <= 10)
SELECT rank, song, artist, plays,
       EXISTS (SELECT 1 FROM song_records r WHERE r.title = t.song AND r.artist_name = t.artist) AS in_catalog
FROM t
"""
TOP_ARTISTS_SQL = f"""
WITH c AS (SELECT artist, count(*) AS plays, count(DISTINCT userId) AS listeners
           FROM ({PLAYS_SQL}) WHERE artist IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INTEGER) AS rank, artist, plays, listeners
FROM c QUALIFY rank <= 10
"""
TOP_SONGS_PER_MONTH_SQL = f"""
WITH c AS (SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
                  song, artist, count(*) AS plays
           FROM ({PLAYS_SQL}) WHERE song IS NOT NULL GROUP BY ALL)
SELECT year, month, CAST(row_number() OVER (PARTITION BY year, month ORDER BY plays DESC,
           song ASC NULLS LAST, artist ASC NULLS LAST) AS INTEGER) AS rank, song, artist, plays
FROM c QUALIFY rank <= 5
"""
UNLISTED_SQL = f"""
WITH c AS (SELECT song, count(*) AS plays, count(DISTINCT artist) AS artists FROM ({PLAYS_SQL}) p
           WHERE song IS NOT NULL AND NOT EXISTS (SELECT 1 FROM song_records r WHERE r.title = p.song)
           GROUP BY song)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song) AS INTEGER) AS rank, song, plays, artists
FROM c QUALIFY rank <= 20
"""
HOUR_OF_DAY_SQL = f"""
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM ({PLAYS_SQL}) GROUP BY 1
"""
WEEKDAY_SQL = f"SELECT strftime(start_time, '%a') AS weekday, count(*) AS plays FROM ({PLAYS_SQL}) GROUP BY 1"
LOCATION_SQL = f"""
SELECT location, count(*) AS plays, count(DISTINCT userId) AS listeners FROM ({PLAYS_SQL}) GROUP BY 1
"""
USER_AGENT_SQL = f"""
SELECT userAgent, count(*) AS plays, count(DISTINCT userId) AS listeners FROM ({PLAYS_SQL}) GROUP BY 1
"""
DAILY_LISTENERS_SQL = f"""
SELECT CAST(start_time AS DATE) AS date, count(DISTINCT userId) AS listeners, count(*) AS plays
FROM ({PLAYS_SQL}) WHERE {_KNOWN} GROUP BY 1
"""
LEVEL_MIX_SQL = f"""
SELECT CAST(start_time AS DATE) AS date,
       count(*) FILTER (WHERE level = 'free') AS free_plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(*) FILTER (WHERE level IS NULL OR level NOT IN ('free', 'paid')) AS other_plays,
       CASE WHEN count(*) FILTER (WHERE level IN ('free', 'paid')) > 0
            THEN count(*) FILTER (WHERE level = 'paid') / count(*) FILTER (WHERE level IN ('free', 'paid'))
       END AS paid_share
FROM ({PLAYS_SQL}) GROUP BY 1
"""
MATCH_RATE_SQL = f"""
SELECT date, plays, matched, matched / plays AS match_rate FROM (
  SELECT CAST(start_time AS DATE) AS date, count(*) AS plays,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_records r
                                        WHERE r.title = p.song AND r.artist_name = p.artist)) AS matched
  FROM ({PLAYS_SQL}) p GROUP BY 1)
"""
SECONDS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS plays, sum(length) AS seconds
FROM ({PLAYS_SQL}) GROUP BY 1
"""
ERROR_RATE_SQL = """
SELECT date, events, errors, errors / events AS error_rate FROM (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS date, count(*) AS events,
         count(*) FILTER (WHERE status = 404) AS errors
  FROM listen_events WHERE ts IS NOT NULL GROUP BY 1)
"""
SESSION_SUMMARY_SQL = """
SELECT userId, sessionId, make_timestamp(min(ts) * 1000) AS first_ts, make_timestamp(max(ts) * 1000) AS last_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       (max(ts) - min(ts)) / 1000.0 AS seconds
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1, 2
"""
USER_SUMMARY_SQL = f"""
WITH p AS (SELECT * FROM ({PLAYS_SQL}) WHERE {_KNOWN}),
s AS (SELECT userId, count(*) AS songs FROM (SELECT DISTINCT userId, song, artist FROM p WHERE song IS NOT NULL)
      GROUP BY 1)
SELECT userId, count(*) AS plays, coalesce(max(s.songs), 0) AS songs, count(DISTINCT sessionId) AS sessions,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM p LEFT JOIN s USING (userId) GROUP BY userId
"""
NEW_LISTENERS_SQL = f"""
SELECT CAST(first_play AS DATE) AS date, count(*) AS new_listeners FROM (
  SELECT userId, min(start_time) AS first_play FROM ({PLAYS_SQL}) WHERE {_KNOWN} GROUP BY 1)
GROUP BY 1
"""
RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', start_time) AS DATE) AS week
           FROM ({PLAYS_SQL}) WHERE {_KNOWN}),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY 1)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS week_offset, count(*) AS active
FROM w JOIN c USING (userId) GROUP BY 1, 2
"""
_LOG_KNOWN = f"SELECT * FROM listen_events WHERE ts IS NOT NULL AND {_KNOWN}"
CANCELLED_SQL = f"""
WITH l AS ({_LOG_KNOWN}),
c AS (SELECT userId, min(ts) AS cts FROM l WHERE page = 'Cancellation Confirmation' GROUP BY 1),
pb AS (SELECT c.userId, count(*) AS n FROM c JOIN l ON l.userId = c.userId
       WHERE l.page = 'NextSong' AND l.ts < c.cts GROUP BY 1),
ll AS (SELECT userId, level FROM (
         SELECT c.userId, l.level, row_number() OVER (PARTITION BY c.userId ORDER BY l.ts DESC, l.level) AS rn
         FROM c JOIN l ON l.userId = c.userId WHERE l.ts <= c.cts AND l.level IS NOT NULL) WHERE rn = 1)
SELECT c.userId, make_timestamp(c.cts * 1000) AS cancelled_at, coalesce(pb.n, 0) AS plays_before,
       ll.level AS last_level
FROM c LEFT JOIN pb USING (userId) LEFT JOIN ll USING (userId)
"""
FUNNEL_SQL = f"""
WITH l AS ({_LOG_KNOWN}),
v AS (SELECT userId, min(ts) AS vts FROM l WHERE page = 'Upgrade' GROUP BY 1),
s AS (SELECT l.userId, min(l.ts) AS sts FROM l JOIN v USING (userId)
      WHERE l.page = 'Submit Upgrade' AND l.ts >= v.vts GROUP BY 1),
p AS (SELECT DISTINCT l.userId FROM l JOIN s USING (userId) WHERE l.level = 'paid' AND l.ts > s.sts)
SELECT 'viewed' AS step, count(*) AS users FROM v
UNION ALL SELECT 'submitted', count(*) FROM s
UNION ALL SELECT 'paid_after', count(*) FROM p
"""
REPEATS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ({PLAYS_SQL}) WHERE song IS NOT NULL),
w AS (SELECT *, lag(song) OVER o AS ps, lag(artist) OVER o AS pa, row_number() OVER o AS rn FROM p
      WINDOW o AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession ASC NULLS LAST,
                   song ASC NULLS LAST, artist ASC NULLS LAST, source_file ASC NULLS LAST))
SELECT userId, sessionId, start_time, song, artist FROM w
WHERE rn > 1 AND song IS NOT DISTINCT FROM ps AND artist IS NOT DISTINCT FROM pa
"""
LEVEL_CHANGES_SQL = f"""
WITH l AS (SELECT * FROM listen_events WHERE ts IS NOT NULL AND level IS NOT NULL AND {_KNOWN}),
w AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId ASC NULLS LAST,
                                 itemInSession ASC NULLS LAST, level ASC NULLS LAST) AS pl FROM l)
SELECT userId, make_timestamp(ts * 1000) AS changed_at, pl AS from_level, level AS to_level
FROM w WHERE pl IS NOT NULL AND level <> pl
"""
INACTIVITY_SQL = f"""
WITH d AS (SELECT userId, ts, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
           FROM ({_LOG_KNOWN}) GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS brk
      FROM d WINDOW w AS (PARTITION BY userId ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY userId ORDER BY ts) AS sid FROM g)
SELECT userId, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       sum(events) AS events, sum(plays) AS plays
FROM s GROUP BY userId, sid
"""

CHURN_SQL = """
WITH p AS (
  SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''),
w AS (SELECT DISTINCT userId, CAST(date_trunc('week', day) AS DATE) AS week FROM p),
c AS (
  SELECT week, count(*) AS active, count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM p WHERE p.userId = w.userId AND p.day >= w.week + 7 AND p.day < w.week + 35)) AS gone
  FROM w GROUP BY week)
SELECT week, active, CASE WHEN (SELECT max(day) FROM p) >= week + 35 THEN gone END AS churned,
       CASE WHEN (SELECT max(day) FROM p) >= week + 35 THEN gone / active END AS churn_share
FROM c
"""

TOGETHER_SQL = """
WITH p AS (
  SELECT DISTINCT userId, sessionId, song, artist FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL AND userId <> ''),
c AS (
  SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS sessions
  FROM p a JOIN p b ON a.userId = b.userId AND a.sessionId IS NOT DISTINCT FROM b.sessionId
  WHERE a.song <> b.song OR a.artist <> b.artist GROUP BY ALL)
SELECT song, artist,
       row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, other_song, other_artist) AS rank,
       other_song, other_artist, sessions
FROM c QUALIFY rank <= 10
"""
