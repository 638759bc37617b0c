"""Small hand-made inputs (all values invented) with hand-derived expected results."""

from pyspark.sql import SparkSession

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, SONG_COLUMNS, EVENT_COLUMNS

CATALOG = [
    # song_id, title, artist_name, artist_id, duration, year, artist_location
    ("S1", "Dawn", "Ada", "A1", 200.5, 2001, "Oslo"),
    ("S2", "Dusk", "Ada", "A1", 180.25, 0, None),
    ("S3", "Rain", "Bo", "A2", 218.93179, 1999, "Lima"),
    ("S4", "Echo", "Cy", "A3", 100.0, 2010, None),
    ("S4", "Echo", "Cy", "A3", 100.0, 2010, None),
    ("S5", "Mute", "Di", "A4", None, None, None),
]

EVENTS = [
    # ts, userId, gender, level, sessionId, itemInSession, page, song, artist, length
    (1541289600100, 1, "F", "free", 10, 0, "NextSong", "Dawn", "Ada", 200.5),
    (1541289600999, 2, "M", "paid", 20, 0, "NextSong", "Rain", "Bo", 218.93179),
    (1541293200000, 1, "F", "paid", 10, 1, "NextSong", "Dawn", "Ada", 200.5),
    (1546297199000, 2, "M", "paid", 21, 0, "NextSong", "Echo", "Cy", 100.0),
    (1541296800000, 3, "F", "free", 30, 0, "NextSong", "Rain", "Bo", 218.931791),
    (1541296860000, 3, "F", "free", 30, 1, "NextSong", "dawn", "Ada", 200.5),
    (1541296920000, 3, "F", "free", 30, 2, "NextSong", "Mute", "Di", None),
    (1541300400000, None, None, "free", 40, 0, "NextSong", "Dawn", "Ada", 200.5),
    (1541304000000, 4, "M", "free", 50, 0, "Home", "Dawn", "Ada", 200.5),
]


def catalog_df(spark: SparkSession):
    rows = []
    for sid, title, name, aid, dur, year, loc in CATALOG:
        r = dict.fromkeys(SONG_COLUMNS)
        r.update(song_id=sid, title=title, artist_name=name, artist_id=aid, duration=dur,
                 year=year, artist_location=loc)
        rows.append(tuple(r[c] for c in SONG_COLUMNS))
    return spark.createDataFrame(rows, STAGING_SONGS.schema)


def events_df(spark: SparkSession):
    rows = []
    for ts, uid, gender, level, sid, item, page, song, artist, length in EVENTS:
        r = dict.fromkeys(EVENT_COLUMNS)
        r.update(ts=ts, userId=uid, gender=gender, level=level, sessionId=sid,
                 itemInSession=item, page=page, song=song, artist=artist, length=length,
                 auth="Logged In", method="PUT", status=200)
        rows.append(tuple(r[c] for c in EVENT_COLUMNS))
    return spark.createDataFrame(rows, STAGING_EVENTS.schema)
