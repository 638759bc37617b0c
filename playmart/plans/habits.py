"""How people listen: skipped songs, yearly recaps and listeners at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import timeparts as tp
from playmart.operators.sequence import with_previous
from playmart.operators.star import plays
from playmart.operators.topk import top_k_rows

_HOUR = 3600
#: Lengths count up to this many seconds; no play of the log comes near.
_LONGEST = 1e9


def _is_finite(value):
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def song_skip_rate(events: DataFrame) -> DataFrame:
    """Per song and artist, plays of known length and the share cut short by another play of the session.

    A play is cut short if the same listener and session has a later play before
    the song could have ended.  Only the next later moment matters, so it is
    looked up once for every moment of a session, whatever was played then.
    """
    moment = ["userId", "sessionId", "ts"]
    played = plays(events).select(*moment, "song", "artist", "length")
    # Backwards in time, the previous moment is the next one.
    moments = played.select(*moment).distinct().withColumn("back", -F.col("ts"))
    following = with_previous(moments, ["userId", "sessionId"], ["back"], ["ts"], -F.floor(F.col("ts") / tp.MS_PER_DAY))
    counted = played.where(_is_finite(F.col("length"))).groupBy(*moment, "song", "artist", F.floor(F.least("length", F.lit(_LONGEST))).alias("seconds")).agg(F.count(F.lit(1)).alias("n"))
    skipped = F.coalesce(F.col("prev_ts") < F.col("ts") + 1000 * F.col("seconds"), F.lit(False))
    rates = counted.join(following.select(*moment, "prev_ts"), moment).groupBy("song", "artist").agg(
        F.sum("n").alias("plays"), F.sum(F.when(skipped, F.col("n")).otherwise(0)).alias("skipped_plays")
    )
    return rates.withColumn("skip_rate", F.col("skipped_plays") / F.col("plays"))


SONG_SKIP_RATE_SQL = """
WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL),
counted AS (
    SELECT song, artist, EXISTS (
        SELECT 1 FROM p AS later
        WHERE later.userId = p.userId AND later.sessionId = p.sessionId AND later.ts > p.ts AND later.ts < p.ts + 1000 * floor(p.length)
    ) AS skipped
    FROM p WHERE isfinite(length)
)
SELECT song, artist, count(*) AS plays, count_if(skipped) AS skipped_plays, count_if(skipped) / count(*) AS skip_rate
FROM counted GROUP BY song, artist
"""


def listener_year_recap(events: DataFrame, top: int = 5) -> DataFrame:
    """Per listener and year: plays, seconds, favourite artists and songs, and the rank among the top artist's fans.

    The rank follows from how many fans have each number of plays, so an artist's
    fans are never sorted, however many there are.
    """
    user = ["userId", "year"]
    played = plays(events).withColumn("year", F.year(tp.ms_to_ts("ts")))
    songs = played.groupBy(*user, "song", "artist").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("seconds"))
    totals = songs.groupBy(*user).agg(F.sum("n").alias("plays"), F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("listened_seconds"))
    by_artist = songs.where("artist is not null").groupBy(*user, "artist").agg(F.sum("n").alias("n"))

    def best(rows: DataFrame, names: list[str], value) -> DataFrame:
        chosen = top_k_rows(rows, user, [F.desc("n"), *names], names[0], top, spread=4)
        return chosen.groupBy(*user).agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", value.alias("value")))), lambda r: r["value"]).alias("best"))

    artists = best(by_artist, ["artist"], F.col("artist")).withColumnRenamed("best", "top_artists")
    whole = songs.where("song is not null and artist is not null")
    favourites = best(whole, ["song", "artist"], F.struct("song", "artist")).withColumnRenamed("best", "top_songs")

    more = Window.partitionBy("artist", "year").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    fans = by_artist.groupBy("artist", "year", "n").agg(F.count(F.lit(1)).alias("fans"))
    ranks = fans.select("artist", "year", "n", (F.coalesce(F.sum("fans").over(more), F.lit(0)) + 1).alias("fan_rank"))
    first = artists.select(*user, F.get("top_artists", F.lit(0)).alias("artist"))
    ranked = first.join(by_artist, [*user, "artist"]).join(ranks, ["artist", "year", "n"]).select(*user, "fan_rank")

    recap = totals.join(artists, user, "left").join(favourites, user, "left").join(ranked, user, "left")
    return recap.select(
        F.col("userId").alias("user_id"),
        "year",
        "plays",
        "listened_seconds",
        F.coalesce("top_artists", F.array().cast("array<string>")).alias("top_artists"),
        F.coalesce("top_songs", F.array().cast("array<struct<song:string,artist:string>>")).alias("top_songs"),
        "fan_rank",
    )


LISTENER_YEAR_RECAP_SQL = """
WITH p AS (
    SELECT userId, CAST(year(epoch_ms(ts)) AS INTEGER) AS year, song, artist, length FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL
), totals AS (
    SELECT userId, year, count(*) AS plays, coalesce(sum(length), 0.0) AS listened_seconds FROM p GROUP BY ALL
), a AS (
    SELECT userId, year, artist, count(*) AS n FROM p WHERE artist IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY artist, year ORDER BY n DESC) AS fan_rank,
        row_number() OVER (PARTITION BY userId, year ORDER BY n DESC, artist) AS place FROM a
), artists AS (
    SELECT userId, year, list(artist ORDER BY place) AS names, min(fan_rank) FILTER (place = 1) AS fan_rank FROM ranked WHERE place <= 5 GROUP BY ALL
), s AS (
    SELECT userId, year, song, artist, count(*) AS n FROM p WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL
), songs AS (
    SELECT userId, year, list((song, artist) ORDER BY place) AS names
    FROM (SELECT *, row_number() OVER (PARTITION BY userId, year ORDER BY n DESC, song, artist) AS place FROM s) WHERE place <= 5 GROUP BY ALL
)
SELECT userId, year, plays, listened_seconds, coalesce(artists.names, []), coalesce(songs.names, []), fan_rank
FROM totals LEFT JOIN artists USING (userId, year) LEFT JOIN songs USING (userId, year)
"""


def _playing(events: DataFrame, by: list[str]) -> DataFrame:
    """When music plays for each ``by``: disjoint spans of whole seconds (start, end), cut at full hours.

    Within an hour, a play counts from where the earlier ones end.
    """
    played = plays(events).where(_is_finite(F.col("length")) & (F.col("length") > 0))
    start = tp.int_divide("ts", 1000)
    spans = played.select(*by, start.alias("start"), (start + F.ceil(F.least("length", F.lit(_LONGEST)))).alias("end")).groupBy(*by, "start").agg(F.max("end").alias("end"))
    hours = F.sequence(F.floor(F.col("start") / _HOUR), F.floor((F.col("end") - 1) / _HOUR))
    pieces = spans.select(*by, "start", "end", F.explode(hours).alias("hour")).select(
        *by, "hour", F.greatest("start", F.col("hour") * _HOUR).alias("start"), F.least("end", (F.col("hour") + 1) * _HOUR).alias("end")
    )
    earlier = Window.partitionBy(*by, "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")


def _changes(spans: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` and second, how many more of the spans begin than end (``n``)."""
    steps = F.array(F.struct(F.col("start").alias("second"), F.lit(1).alias("n")), F.struct(F.col("end").alias("second"), F.lit(-1).alias("n")))
    return spans.select(*by, F.inline(steps)).groupBy(*by, "second").agg(F.sum("n").alias("n"))


def peak_concurrent_listeners(events: DataFrame) -> DataFrame:
    """Per UTC day, the most listeners with music playing in the same second, and the first such second.

    Each hour is counted on its own, from the number of listeners who start and
    stop in each second: at most 3,601 rows for an hour.
    """
    changes = _changes(_playing(events, ["userId"]), ["hour"])
    active = changes.select("hour", "second", F.sum("n").over(Window.partitionBy("hour").orderBy("second")).alias("listeners"))
    # An hour's last change may fall on the next hour's first second, where nobody of this hour is left.
    day = F.floor(F.col("hour") / 24).cast("int")
    peak = active.groupBy(F.date_add(F.lit("1970-01-01").cast("date"), day).alias("day")).agg(F.min(F.struct((-F.col("listeners")).alias("n"), "second")).alias("peak"))
    return peak.select("day", (-F.col("peak.n")).alias("peak_listeners"), F.timestamp_add("SECOND", F.col("peak.second"), tp.epoch()).alias("peak_at"))


PEAK_CONCURRENT_LISTENERS_SQL = """
WITH active AS (
    SELECT DISTINCT userId, unnest(range(ts // 1000, ts // 1000 + CAST(ceil(length) AS BIGINT))) AS second
    FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL AND isfinite(length) AND length > 0
), counted AS (
    SELECT second, count(*) AS n FROM active GROUP BY second
), ranked AS (
    SELECT *, CAST(make_timestamp(second * 1000000) AS DATE) AS day,
        row_number() OVER (PARTITION BY second // 86400 ORDER BY n DESC, second) AS place FROM counted
)
SELECT day, n AS peak_listeners, make_timestamp(second * 1000000) AS peak_at FROM ranked WHERE place = 1
"""


def shared_accounts(events: DataFrame) -> DataFrame:
    """Listeners with music playing in two or more sessions in the same second: for how long, in how many, and since when.

    Overlapping plays of one session are one span, so only different sessions
    add up.  Each listener's hour is counted on its own.
    """
    hour = Window.partitionBy("userId", "hour").orderBy("second")
    active = _changes(_playing(events, ["userId", "sessionId"]), ["userId", "hour"]).select(
        "userId", "second", F.sum("n").over(hour).alias("sessions"), (F.lead("second").over(hour) - F.col("second")).alias("seconds")
    )
    return active.where("sessions > 1").groupBy(F.col("userId").alias("user_id")).agg(
        F.sum("seconds").alias("shared_seconds"), F.max("sessions").alias("most_sessions"), F.timestamp_add("SECOND", F.min("second"), tp.epoch()).alias("first_shared_at")
    )


SHARED_ACCOUNTS_SQL = """
WITH active AS (
    SELECT DISTINCT userId, sessionId, unnest(range(ts // 1000, ts // 1000 + CAST(ceil(length) AS BIGINT))) AS second
    FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL AND isfinite(length) AND length > 0
), shared AS (
    SELECT userId, second, count(*) AS n FROM active GROUP BY ALL HAVING n > 1
)
SELECT userId AS user_id, count(*) AS shared_seconds, max(n) AS most_sessions, make_timestamp(min(second) * 1000000) AS first_shared_at
FROM shared GROUP BY userId
"""
