"""Listener activity analytics over the event log (staging-event layout).

All jobs are groupings, joins and windows over built-in expressions.  Every
per-listener ordered computation goes through ``operators.sequence`` so one
very active listener cannot end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import text
from playmart.functions import timeparts as tp
from playmart.operators import sequence
from playmart.operators.cooccurrence import shared_members
from playmart.operators.sketches import heavy_hitters
from playmart.operators.keys import asc_nulls_last, desc_nulls_last, first_per_key
from playmart.operators.star import is_play
from playmart.operators.topk import top_k_rows
from playmart.schemas import EVENT_COLUMNS

SESSION_GAP_MS = 1_800_000


def day_bucket():
    """Calendar day of the event time: the bucket of per-listener ordered operations."""
    return tp.int_divide("ts", tp.MS_PER_DAY)
WEEK_MS = 604_800_000


def known(events: DataFrame) -> DataFrame:
    return events.where(F.col("userId").isNotNull())


def plays(events: DataFrame) -> DataFrame:
    return events.where(is_play())


def daily_active_users(events: DataFrame) -> DataFrame:
    play = F.col("page") == "NextSong"
    return (
        known(events)
        .groupBy(tp.ms_to_date("ts").alias("day"))
        .agg(
            F.count_distinct("userId").alias("active_users"),
            F.count_distinct(F.when(play, F.col("userId"))).alias("players"),
            F.count_if(play).alias("plays"),
        )
    )


def monthly_active_users(events: DataFrame) -> DataFrame:
    d = tp.ms_to_date("ts")
    return (
        plays(events)
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(
            F.count_distinct("userId").alias("players"),
            F.count_distinct(F.when(F.col("level") == "paid", F.col("userId"))).alias(
                "paid_players"
            ),
            F.count(F.lit(1)).alias("plays"),
        )
    )


def session_summary(events: DataFrame) -> DataFrame:
    play = F.col("page") == "NextSong"
    return known(events).groupBy(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
        F.count_distinct(F.when(play, F.col("song")), F.when(play, F.col("artist"))).alias(
            "distinct_songs"
        ),
        tp.ms_to_ts(F.min("ts")).alias("started_at"),
        tp.ms_to_ts(F.max("ts")).alias("ended_at"),
    )


def listening_time_per_user(events: DataFrame) -> DataFrame:
    return plays(events).groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listened_seconds"),
        F.count_distinct("song", "artist").alias("distinct_songs"),
    )


def error_rate_by_hour(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(F.hour(tp.ms_to_ts("ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == 404).alias("errors"))
        .withColumn("error_rate", F.col("errors").cast("double") / F.col("events"))
    )


def platform_mix(events: DataFrame) -> DataFrame:
    return (
        plays(events)
        .groupBy(text.platform("userAgent").alias("platform"), "level")
        .agg(F.count_distinct("userId").alias("listeners"), F.count(F.lit(1)).alias("plays"))
    )


def plays_cube(events: DataFrame) -> DataFrame:
    return (
        plays(events)
        .cube("level", "gender", F.hour(tp.ms_to_ts("ts")).alias("hour"))
        .agg(F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("plays"))
        .select("level", "gender", "hour", "grouping_id", "plays")
    )


def registration_cohorts(events: DataFrame) -> DataFrame:
    d = tp.ms_to_date("registration")
    return (
        events.where(F.col("userId").isNotNull() & F.col("registration").isNotNull())
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count_distinct("userId").alias("user_count"))
    )


def latest_user_profile(events: DataFrame) -> DataFrame:
    """Profile of each listener's latest play, with first/last play and play count."""
    rest = [c for c in EVENT_COLUMNS if c not in ("ts", "sessionId", "itemInSession", "userId")]
    order = desc_nulls_last("ts") + asc_nulls_last("sessionId") + asc_nulls_last("itemInSession")
    for c in rest:
        order += asc_nulls_last(c)
    p = plays(events)
    latest = first_per_key(
        p, ["userId"], order, ["firstName", "lastName", "gender", "level", "ts"]
    )
    totals = p.groupBy("userId").agg(F.min("ts").alias("_first"), F.count(F.lit(1)).alias("plays"))
    return latest.join(totals, "userId").select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        tp.ms_to_ts("_first").alias("first_play"),
        tp.ms_to_ts("ts").alias("last_play"),
        "plays",
    )


def _tier_rows(events: DataFrame) -> DataFrame:
    return events.where(F.col("userId").isNotNull() & F.col("level").isin("free", "paid")).select(
        "userId", "ts", "sessionId", "itemInSession", "level"
    )


_TIER_ORDER = ["ts", "sessionId", "itemInSession", "level"]


def _tier_changes(events: DataFrame) -> DataFrame:
    seq = sequence.with_previous(
        _tier_rows(events), ["userId"], _TIER_ORDER, ["level"], day_bucket()
    )
    return seq


def level_changes(events: DataFrame) -> DataFrame:
    """Each known listener's moves between the free and paid tiers."""
    seq = _tier_changes(events)
    return seq.where(F.col("has_prev") & (F.col("prev_level") != F.col("level"))).select(
        F.col("userId").alias("user_id"),
        tp.ms_to_ts("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def user_level_history(events: DataFrame) -> DataFrame:
    """Type-2 history: one row per unbroken stretch of a listener on one tier.

    A stretch ends where the next one starts.  The next start is found as the
    "previous" row in reversed order (time and positions negated, 'paid'
    before 'free'), so it uses the same skew-safe bucketed operator.
    """
    seq = _tier_changes(events)
    starts = seq.where(~F.col("has_prev") | (F.col("prev_level") != F.col("level"))).select(
        "userId", "ts", "sessionId", "itemInSession", "level"
    )
    reversed_order = starts.select(
        "*",
        (-F.col("ts")).alias("_rts"),
        (-F.col("sessionId")).alias("_rsession"),
        (-F.col("itemInSession")).alias("_ritem"),
        F.when(F.col("level") == "paid", 0).otherwise(1).alias("_rlevel"),
    )
    nxt = sequence.with_previous(
        reversed_order,
        ["userId"],
        ["_rts", "_rsession", "_ritem", "_rlevel"],
        ["ts"],
        -day_bucket(),
    )
    return nxt.select(
        F.col("userId").alias("user_id"),
        "level",
        tp.ms_to_ts("ts").alias("valid_from"),
        tp.ms_to_ts("prev_ts").alias("valid_to"),
        (~F.col("has_prev")).alias("is_current"),
    )


def session_flow(events: DataFrame) -> DataFrame:
    """Page-to-page steps inside the sessions of known listeners."""
    rows = known(events).select("userId", "sessionId", "itemInSession", "ts", "page")
    seq = sequence.with_previous(
        rows,
        ["userId", "sessionId"],
        ["itemInSession", "ts", "page"],
        ["page"],
        tp.int_divide("itemInSession", 256),
    )
    return (
        seq.where(F.col("has_prev"))
        .groupBy(F.col("prev_page").alias("page"), F.col("page").alias("next_page"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def inactivity_sessions(events: DataFrame) -> DataFrame:
    """Sessions re-derived from play times (30-minute gaps) next to the app's session ids."""
    p = plays(events).select("userId", "ts", "sessionId")
    seq = sequence.with_previous(p, ["userId"], ["ts"], ["ts"], day_bucket())
    starts = seq.withColumn(
        "_start",
        F.when(
            ~F.col("has_prev") | (F.col("ts") - F.col("prev_ts") >= SESSION_GAP_MS), F.col("ts")
        ),
    )
    tagged = sequence.with_carried(
        starts, ["userId"], ["ts"], "_start", "session_start", day_bucket()
    )
    per_session = tagged.groupBy("userId", "session_start").agg(F.count(F.lit(1)).alias("n"))
    derived = per_session.groupBy("userId").agg(
        F.count(F.lit(1)).alias("sessions"), F.max("n").alias("longest_session_plays")
    )
    app = p.groupBy("userId").agg(F.count_distinct("sessionId").alias("app_sessions"))
    return derived.join(app, "userId").select(
        F.col("userId").alias("user_id"), "sessions", "longest_session_plays", "app_sessions"
    )


def listening_streaks(events: DataFrame) -> DataFrame:
    """Longest run of consecutive play days per listener (gaps and islands)."""
    days = plays(events).select("userId", tp.ms_to_date("ts").alias("d")).distinct()
    w = Window.partitionBy("userId").orderBy("d")
    islands = days.withColumn("_grp", F.date_sub("d", F.row_number().over(w)))
    runs = islands.groupBy("userId", "_grp").agg(
        F.count(F.lit(1)).cast("int").alias("len"), F.min("d").alias("start")
    )
    best = runs.groupBy("userId").agg(
        F.min(F.struct((-F.col("len")).alias("nl"), F.col("start").alias("s"))).alias("b"),
        F.sum("len").cast("int").alias("active_days"),
    )
    return best.select(
        F.col("userId").alias("user_id"),
        (-F.col("b.nl")).cast("int").alias("longest_streak_days"),
        F.col("b.s").alias("streak_start"),
        "active_days",
    )


def _monday(d):
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_retention(events: DataFrame) -> DataFrame:
    weeks = plays(events).select("userId", _monday(tp.ms_to_date("ts")).alias("week")).distinct()
    cohorts = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    return (
        weeks.join(cohorts, "userId")
        .withColumn("weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def new_listener_first_week(events: DataFrame) -> DataFrame:
    """Plays and tier in the first seven days of listeners who joined during the log."""
    span_start = events.agg(F.min("ts")).first()[0]
    rows = events.where(F.col("userId").isNotNull() & F.col("registration").isNotNull())
    reg = rows.groupBy("userId").agg(F.min("registration").alias("reg"))
    reg = reg.where(F.col("reg") >= F.lit(span_start))
    inside = (
        (F.col("page") == "NextSong")
        & (F.col("ts") >= F.col("reg"))
        & (F.col("ts") < F.col("reg") + WEEK_MS)
    )
    per_user = (
        rows.select("userId", "ts", "page", "level")
        .join(reg, "userId")
        .groupBy("userId", "reg")
        .agg(
            F.count_if(inside).alias("plays_7d"),
            F.coalesce(F.max(inside & (F.col("level") == "paid")), F.lit(False)).alias("paid_7d"),
        )
    )
    return per_user.select(
        F.col("userId").alias("user_id"),
        tp.ms_to_ts("reg").alias("registered_at"),
        "plays_7d",
        "paid_7d",
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    k = known(events).select("userId", "ts", "page", "level")
    viewed = k.where(F.col("page") == "Upgrade").groupBy("userId").agg(F.min("ts").alias("t1"))
    submitted = (
        k.where(F.col("page") == "Submit Upgrade")
        .join(viewed, "userId")
        .where(F.col("ts") >= F.col("t1"))
        .groupBy("userId")
        .agg(F.min("ts").alias("t2"))
    )
    paid = (
        k.where(F.col("level") == "paid")
        .join(submitted, "userId")
        .where(F.col("ts") > F.col("t2"))
        .select("userId")
        .distinct()
    )

    def stage(no: int, name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count_distinct("userId").alias("users")).select(
            F.lit(no).cast("int").alias("stage_no"), F.lit(name).alias("stage"), "users"
        )

    return (
        stage(1, "viewed_upgrade", viewed)
        .unionByName(stage(2, "submitted_upgrade", submitted))
        .unionByName(stage(3, "paid_after", paid))
    )


def churned_users(events: DataFrame) -> DataFrame:
    k = known(events).select("userId", "ts", "page", "level")
    churn = first_per_key(
        k.where(F.col("page") == "Cancellation Confirmation"),
        ["userId"],
        asc_nulls_last("ts") + asc_nulls_last("level"),
        ["ts", "level"],
    ).withColumnRenamed("ts", "t_churn")
    stats = (
        k.select("userId", F.col("ts").alias("t"), F.col("page").alias("p"))
        .join(churn.select("userId", "t_churn"), "userId")
        .groupBy("userId")
        .agg(
            F.count_if((F.col("p") == "NextSong") & (F.col("t") < F.col("t_churn"))).alias(
                "plays_before"
            ),
            F.max(F.col("t") > F.col("t_churn")).alias("active_after"),
        )
    )
    return churn.join(stats, "userId").select(
        F.col("userId").alias("user_id"),
        tp.ms_to_ts("t_churn").alias("churned_at"),
        "level",
        "plays_before",
        "active_after",
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    # Few events repeat, so counting before the shuffle would only hold all rows of a file part in memory.
    return (
        events.repartition(*EVENT_COLUMNS)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def approx_session_length_quantiles(events: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile of plays per session (Greenwald-Khanna sketch)."""
    qs = [0.5, 0.9, 0.99]
    per_session = plays(events).groupBy("userId", "sessionId").agg(F.count(F.lit(1)).alias("n"))
    est = per_session.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return est.select(
        F.posexplode("v").alias("i", "plays_estimate")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("plays_estimate").cast("double").alias("plays_estimate"),
    )



def approx_heavy_hitter_songs(events: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """(song, artist) pairs holding at least ``share`` of all plays, with estimated counts.

    Misra-Gries counters underestimate by at most P / (k + 1); pairs whose
    counter reaches ``share * P - P / (k + 1)`` are reported, which keeps
    every true heavy hitter.  The estimate adds back half the error bound.
    """
    p = plays(events).select("song", "artist")
    total = p.count()
    if total == 0:
        return p.select("song", "artist", F.lit(0).cast("long").alias("plays_estimate")).limit(0)
    err = total / (k + 1)
    counters = heavy_hitters(p, ["song", "artist"], k)
    return counters.where(F.col("counter") >= share * total - err).select(
        "song", "artist", F.round(F.col("counter") + err / 2).cast("long").alias("plays_estimate")
    )



def similar_artists(events: DataFrame, min_listeners: int = 20, k: int = 5) -> DataFrame:
    """For each artist with enough listeners, the k artists whose listeners overlap most.

    Overlaps are exact: a sparse product of the artist-by-listener matrix
    (``operators.cooccurrence``), of which only each artist's closest k are kept.  jaccard = shared / (|A| + |B| - shared).
    """
    pairs = (
        plays(events).where(F.col("artist").isNotNull()).select("artist", "userId").distinct()
    )
    sizes = pairs.groupBy("artist").agg(F.count(F.lit(1)).alias("n"))
    big = sizes.where(F.col("n") >= min_listeners)
    incidence = pairs.join(big.select("artist"), "artist", "left_semi")
    both = shared_members(incidence, "artist", "userId", closest=k).select(
        F.col("item_a").alias("artist"), F.col("item_b").alias("similar_artist"), "shared"
    )
    na = big.select(F.col("artist"), F.col("n").alias("na"))
    nb = big.select(F.col("artist").alias("similar_artist"), F.col("n").alias("nb"))
    scored = (
        both.join(na, "artist")
        .join(nb, "similar_artist")
        .withColumn(
            "jaccard",
            F.col("shared").cast("double") / (F.col("na") + F.col("nb") - F.col("shared")),
        )
        .where(F.col("jaccard") > 0)
    )
    top = top_k_rows(
        scored, ["artist"], [F.col("jaccard").desc(), F.col("similar_artist").asc()],
        "similar_artist", k,
    )
    return top.select("artist", "similar_artist", "jaccard", "rank")



def listening_by_hour_and_platform(events: DataFrame) -> DataFrame:
    """Plays, listeners and seconds of music per hour of day and client platform.

    Sizes peak load per client: hour is UTC, platform follows ``platform_mix``.
    """
    return (
        plays(events)
        .groupBy(
            F.hour(tp.ms_to_ts("ts")).alias("hour"), text.platform("userAgent").alias("platform")
        )
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("userId").alias("listeners"),
            F.coalesce(F.sum("length"), F.lit(0.0)).alias("listened_seconds"),
        )
    )


def paid_conversion_by_cohort(events: DataFrame) -> DataFrame:
    """Per registration month: listeners, those ever seen on the paid tier, and their share.

    A listener belongs to the month of their smallest registration; any event
    with level exactly 'paid' counts as paid.
    """
    rows = events.where(F.col("userId").isNotNull() & F.col("registration").isNotNull())
    per_user = rows.groupBy("userId").agg(
        F.min("registration").alias("reg"),
        F.max(F.col("level") == "paid").alias("paid"),
    )
    d = tp.ms_to_date("reg")
    return (
        per_user.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("listeners"),
            F.count_if(F.col("paid")).alias("paid_listeners"),
        )
        .withColumn("paid_share", F.col("paid_listeners").cast("double") / F.col("listeners"))
    )



def session_length_by_tier(events: DataFrame) -> DataFrame:
    """How many sessions have each number of plays, by the tier of their first play.

    Sessions are (listener, session id) pairs with at least one play; the
    first play is the one with the smallest position, then time, then level.
    Compares engagement between free and paid listening.
    """
    p = plays(events).select("userId", "sessionId", "itemInSession", "ts", "level")
    first = first_per_key(
        p,
        ["userId", "sessionId"],
        asc_nulls_last("itemInSession") + asc_nulls_last("ts") + asc_nulls_last("level"),
        ["level"],
    )
    sizes = p.groupBy("userId", "sessionId").agg(F.count(F.lit(1)).alias("plays"))
    return (
        sizes.join(first, ["userId", "sessionId"])
        .groupBy("level", "plays")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


# -- reference SQL (DuckDB) over the input table ``listen_log`` --------------
# ``ts_of(x)`` is the timestamp of epoch milliseconds x, ``day_of(x)`` its date.

def _ts(x: str) -> str:
    return f"make_timestamp(CAST({x} AS BIGINT) * 1000)"


def _day(x: str) -> str:
    return f"CAST({_ts(x)} AS DATE)"


_PLAYS = "(SELECT * FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL)"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_day('ts')} AS day, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN userId END) AS players,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_log WHERE userId IS NOT NULL GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(year({_day('ts')}) AS INTEGER) AS year, CAST(month({_day('ts')}) AS INTEGER) AS month,
       count(DISTINCT userId) AS players,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_players,
       count(*) AS plays
FROM {_PLAYS} GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listened_seconds,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                      THEN struct_pack(s := song, a := artist) END) AS distinct_songs,
       {_ts('min(ts)')} AS started_at, {_ts('max(ts)')} AS ended_at
FROM listen_log WHERE userId IS NOT NULL GROUP BY 1, 2
"""

LISTENING_TIME_PER_USER_SQL = f"""
SELECT userId AS user_id, count(*) AS plays, coalesce(sum(length), 0.0) AS listened_seconds,
       count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL
                      THEN struct_pack(s := song, a := artist) END) AS distinct_songs
FROM {_PLAYS} GROUP BY 1
"""

ERROR_RATE_BY_HOUR_SQL = f"""
SELECT CAST(hour({_ts('ts')}) AS INTEGER) AS hour, count(*) AS events,
       count(*) FILTER (WHERE status = 404) AS errors,
       (count(*) FILTER (WHERE status = 404))::DOUBLE / count(*) AS error_rate
FROM listen_log GROUP BY 1
"""

PLATFORM_MIX_SQL = f"""
SELECT CASE WHEN userAgent IS NULL THEN NULL
            WHEN contains(userAgent, 'iPhone') OR contains(userAgent, 'iPad') THEN 'ios'
            WHEN contains(userAgent, 'Android') THEN 'android'
            WHEN contains(userAgent, 'Macintosh') THEN 'mac'
            WHEN contains(userAgent, 'Windows') THEN 'windows'
            WHEN contains(userAgent, 'Linux') OR contains(userAgent, 'X11') THEN 'linux'
            ELSE 'other' END AS platform,
       level, count(DISTINCT userId) AS listeners, count(*) AS plays
FROM {_PLAYS} GROUP BY 1, 2
"""

PLAYS_CUBE_SQL = f"""
SELECT level, gender, hour, CAST(grouping(level, gender, hour) AS INTEGER) AS grouping_id,
       count(*) AS plays
FROM (SELECT level, gender, CAST(hour({_ts('ts')}) AS INTEGER) AS hour FROM {_PLAYS})
GROUP BY CUBE (level, gender, hour)
"""

REGISTRATION_COHORTS_SQL = f"""
SELECT CAST(year({_day('registration')}) AS INTEGER) AS year,
       CAST(month({_day('registration')}) AS INTEGER) AS month,
       count(DISTINCT userId) AS user_count
FROM listen_log WHERE userId IS NOT NULL AND registration IS NOT NULL GROUP BY 1, 2
"""

LATEST_USER_PROFILE_SQL = f"""
WITH p AS {_PLAYS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId, itemInSession,
      artist NULLS LAST, auth NULLS LAST, firstName NULLS LAST, gender NULLS LAST,
      lastName NULLS LAST, length NULLS LAST, level NULLS LAST, location NULLS LAST,
      method NULLS LAST, page NULLS LAST, registration NULLS LAST, song NULLS LAST,
      status NULLS LAST, userAgent NULLS LAST) AS rn,
    min(ts) OVER (PARTITION BY userId) AS first_ts,
    count(*) OVER (PARTITION BY userId) AS n
  FROM p
)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
       {_ts('first_ts')} AS first_play, {_ts('ts')} AS last_play, n AS plays
FROM ranked WHERE rn = 1
"""

_TIER_SEQ = """
WITH r AS (
  SELECT userId, ts, sessionId, itemInSession, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev,
         row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS rn
  FROM listen_log WHERE userId IS NOT NULL AND level IN ('free', 'paid')
)"""

LEVEL_CHANGES_SQL = _TIER_SEQ + f"""
SELECT userId AS user_id, {_ts('ts')} AS changed_at, prev AS from_level, level AS to_level
FROM r WHERE rn > 1 AND prev <> level
"""

USER_LEVEL_HISTORY_SQL = _TIER_SEQ + f"""
, s AS (SELECT * FROM r WHERE rn = 1 OR prev <> level)
SELECT userId AS user_id, level, {_ts('ts')} AS valid_from,
       {_ts('lead(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level)')}
         AS valid_to,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) IS NULL
         AS is_current
FROM s
"""

SESSION_FLOW_SQL = """
SELECT page, next_page, count(*) AS transitions FROM (
  SELECT page, lead(page) OVER w AS next_page, row_number() OVER w AS rn,
         count(*) OVER (PARTITION BY userId, sessionId) AS n
  FROM listen_log WHERE userId IS NOT NULL
  WINDOW w AS (PARTITION BY userId, sessionId ORDER BY itemInSession, ts, page)
) WHERE rn < n GROUP BY 1, 2
"""

INACTIVITY_SESSIONS_SQL = f"""
WITH p AS {_PLAYS},
g AS (
  SELECT userId, ts, sessionId,
         CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) >= 1800000
              THEN 1 ELSE 0 END AS is_start
  FROM p
),
s AS (
  SELECT userId, sum(is_start) OVER (PARTITION BY userId ORDER BY ts
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno
  FROM g
),
per AS (SELECT userId, sno, count(*) AS n FROM s GROUP BY 1, 2)
SELECT per.userId AS user_id, count(*) AS sessions, max(n) AS longest_session_plays,
       any_value(a.app_sessions) AS app_sessions
FROM per JOIN (SELECT userId, count(DISTINCT sessionId) AS app_sessions FROM p GROUP BY 1) a
  ON per.userId = a.userId
GROUP BY per.userId
"""

LISTENING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT userId, {_day('ts')} AS d FROM {_PLAYS}),
g AS (SELECT userId, d, d - CAST(row_number() OVER (PARTITION BY userId ORDER BY d) AS INTEGER)
        AS grp FROM d),
runs AS (SELECT userId, grp, count(*) AS len, min(d) AS start FROM g GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY len DESC, start) AS rn,
                  sum(len) OVER (PARTITION BY userId) AS active FROM runs)
SELECT userId AS user_id, CAST(len AS INTEGER) AS longest_streak_days, start AS streak_start,
       CAST(active AS INTEGER) AS active_days
FROM ranked WHERE rn = 1
"""

WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', {_day('ts')}) AS DATE) AS week
           FROM {_PLAYS}),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS weeks_since,
       count(*) AS users
FROM w JOIN c ON w.userId = c.userId GROUP BY 1, 2
"""

NEW_LISTENER_FIRST_WEEK_SQL = f"""
WITH rows AS (SELECT * FROM listen_log WHERE userId IS NOT NULL AND registration IS NOT NULL),
reg AS (SELECT userId, min(registration) AS reg FROM rows GROUP BY 1
        HAVING min(registration) >= (SELECT min(ts) FROM listen_log))
SELECT reg.userId AS user_id, {_ts('reg.reg')} AS registered_at,
       count(*) FILTER (WHERE page = 'NextSong' AND ts >= reg.reg AND ts < reg.reg + 604800000)
         AS plays_7d,
       coalesce(bool_or(page = 'NextSong' AND ts >= reg.reg AND ts < reg.reg + 604800000
                        AND level = 'paid'), false) AS paid_7d
FROM rows JOIN reg ON rows.userId = reg.userId GROUP BY reg.userId, reg.reg
"""

UPGRADE_FUNNEL_SQL = """
WITH k AS (SELECT * FROM listen_log WHERE userId IS NOT NULL),
v AS (SELECT userId, min(ts) AS t1 FROM k WHERE page = 'Upgrade' GROUP BY 1),
s AS (SELECT k.userId, min(k.ts) AS t2 FROM k JOIN v ON k.userId = v.userId
      WHERE k.page = 'Submit Upgrade' AND k.ts >= v.t1 GROUP BY 1),
p AS (SELECT DISTINCT k.userId FROM k JOIN s ON k.userId = s.userId
      WHERE k.level = 'paid' AND k.ts > s.t2)
SELECT 1 AS stage_no, 'viewed_upgrade' AS stage, count(DISTINCT userId) AS users FROM v
UNION ALL SELECT 2, 'submitted_upgrade', count(DISTINCT userId) FROM s
UNION ALL SELECT 3, 'paid_after', count(DISTINCT userId) FROM p
"""

CHURNED_USERS_SQL = f"""
WITH k AS (SELECT * FROM listen_log WHERE userId IS NOT NULL),
c AS (SELECT userId, ts, level FROM (
        SELECT userId, ts, level,
               row_number() OVER (PARTITION BY userId ORDER BY ts, level NULLS LAST) AS rn
        FROM k WHERE page = 'Cancellation Confirmation') WHERE rn = 1)
SELECT c.userId AS user_id, {_ts('c.ts')} AS churned_at, c.level,
       count(*) FILTER (WHERE k.page = 'NextSong' AND k.ts < c.ts) AS plays_before,
       bool_or(k.ts > c.ts) AS active_after
FROM c JOIN k ON c.userId = k.userId GROUP BY c.userId, c.ts, c.level
"""

DUPLICATE_EVENTS_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
       page, registration, sessionId, song, status, ts, userAgent, userId, count(*) AS copies
FROM listen_log
GROUP BY ALL HAVING count(*) >= 2
"""

SIMILAR_ARTISTS_SQL = f"""
WITH l AS (SELECT DISTINCT artist, userId FROM {_PLAYS} WHERE artist IS NOT NULL),
n AS (SELECT artist, count(*) AS n FROM l GROUP BY 1 HAVING count(*) >= 20),
lq AS (SELECT l.* FROM l JOIN n USING (artist)),
s AS (SELECT a.artist AS artist, b.artist AS similar_artist, count(*) AS shared
      FROM lq a JOIN lq b ON a.userId = b.userId AND a.artist <> b.artist GROUP BY 1, 2),
j AS (SELECT s.artist, s.similar_artist, s.shared::DOUBLE / (na.n + nb.n - s.shared) AS jaccard
      FROM s JOIN n na ON s.artist = na.artist JOIN n nb ON s.similar_artist = nb.artist)
SELECT artist, similar_artist, jaccard, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY artist ORDER BY jaccard DESC, similar_artist) AS rank
  FROM j WHERE jaccard > 0)
WHERE rank <= 5
"""

LISTENING_BY_HOUR_AND_PLATFORM_SQL = f"""
SELECT CAST(hour({_ts('ts')}) AS INTEGER) AS hour,
       CASE WHEN userAgent IS NULL THEN NULL
            WHEN contains(userAgent, 'iPhone') OR contains(userAgent, 'iPad') THEN 'ios'
            WHEN contains(userAgent, 'Android') THEN 'android'
            WHEN contains(userAgent, 'Macintosh') THEN 'mac'
            WHEN contains(userAgent, 'Windows') THEN 'windows'
            WHEN contains(userAgent, 'Linux') OR contains(userAgent, 'X11') THEN 'linux'
            ELSE 'other' END AS platform,
       count(*) AS plays, count(DISTINCT userId) AS listeners,
       coalesce(sum(length), 0.0) AS listened_seconds
FROM {_PLAYS} GROUP BY 1, 2
"""

PAID_CONVERSION_BY_COHORT_SQL = f"""
WITH u AS (SELECT userId, min(registration) AS reg, bool_or(level = 'paid') AS paid
           FROM listen_log WHERE userId IS NOT NULL AND registration IS NOT NULL GROUP BY 1)
SELECT CAST(year({_day('reg')}) AS INTEGER) AS year, CAST(month({_day('reg')}) AS INTEGER) AS month,
       count(*) AS listeners, count(*) FILTER (WHERE paid) AS paid_listeners,
       (count(*) FILTER (WHERE paid))::DOUBLE / count(*) AS paid_share
FROM u GROUP BY 1, 2
"""

SESSION_LENGTH_BY_TIER_SQL = f"""
WITH p AS {_PLAYS},
first AS (SELECT userId, sessionId, level FROM (
  SELECT userId, sessionId, level, row_number() OVER (PARTITION BY userId, sessionId
           ORDER BY itemInSession NULLS LAST, ts NULLS LAST, level NULLS LAST) AS rn FROM p)
  WHERE rn = 1),
sizes AS (SELECT userId, sessionId, count(*) AS plays FROM p GROUP BY 1, 2)
SELECT f.level, s.plays, count(*) AS sessions
FROM sizes s JOIN first f ON s.userId = f.userId AND s.sessionId = f.sessionId
GROUP BY 1, 2
"""
