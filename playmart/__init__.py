"""playmart: a Spark-native star-schema warehouse for music-streaming activity.

It loads raw JSON event logs and song files into typed staging tables, builds a
song-play fact table with user, song, artist and time dimensions, checks data
quality, and reports on listening behaviour, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
