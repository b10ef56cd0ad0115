"""Music play events over the recorded message topic (``play_messages``), as batches.

Messages are decoded once with Spark's JSON reader; a message that does not
decode stays as a row with missing fields, so counts can be reconciled
with the raw topic.  Windows are 5-minute tumbling intervals of event time
aligned to the epoch.  Counting is a hash aggregation with a map-side
partial step, so the hot song is pre-combined in every task; ranking then
works on per-window counts, whose number per window is bounded by the
song catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.messages import decode_play_messages, encode_play_event
from sluice.operators.ranking import top_n_per_group
from sluice.session import new_work_path, use_utc
from sluice.sources.messages import publish_messages
from sluice.tables import PLAY_MESSAGES, read_table

WINDOW = "5 minutes"
TOP_N = 3


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, PLAY_MESSAGES)


def plays_only(decoded: DataFrame) -> DataFrame:
    """Events whose action is exactly ``play`` (case-sensitive, untrimmed)."""
    return decoded.filter(F.col("action") == "play")


def window_counts(plays: DataFrame, time_col: str = "event_time", duration: str = WINDOW) -> DataFrame:
    """Plays per tumbling window, region and song (NULL keys form their own groups)."""
    return (plays.filter(F.col(time_col).isNotNull())
                 .groupBy(F.window(time_col, duration).alias("w"), "region", "song_id")
                 .agg(F.count(F.lit(1)).alias("count"))
                 .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "region", "song_id", "count"))


def rank_top_songs(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` songs with the most plays per window and region, rn 1..n.

    Ties at equal counts are broken by song id, NULL first.
    """
    ranked = top_n_per_group(counts, ["window_start", "region"],
                             [F.desc("count"), F.asc("song_id")], n)
    return ranked.select("window_start", "window_end", "region", "song_id", "count",
                         F.col("rn").cast("int").alias("rn"))


def play_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed event per message: song, event seconds and time, region, action."""
    return decode_play_messages(messages(spark, data_dir))


def play_events_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events whose action is exactly ``play``."""
    return plays_only(play_messages_decode(spark, data_dir))


def play_region_song_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per region and song over the whole topic, with or without event time."""
    return (play_events_filter(spark, data_dir).groupBy("region", "song_id")
            .agg(F.count(F.lit(1)).alias("plays")))


def song_play_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per 5-minute event-time window, region and song, however late they arrived."""
    return window_counts(play_events_filter(spark, data_dir))


def top_songs_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top three songs per region and 5-minute event-time window, over all messages."""
    return rank_top_songs(song_play_counts_all(spark, data_dir))


def encode_events(decoded: DataFrame) -> DataFrame:
    """Unkeyed JSON messages for decoded events: msg_offset, kafka_partition, msg_value."""
    return decoded.select("msg_offset", "kafka_partition", encode_play_event().alias("msg_value"))


def play_events_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every decoded event as a JSON message and publish it to a replay folder.

    Returns the published messages as read back from the folder.
    """
    target = new_work_path(spark, "play-events-topic")
    publish_messages(encode_events(play_messages_decode(spark, data_dir)), target)
    return spark.read.parquet(target)


# DuckDB spelling of the decoding rules, shared by the SQL checks below.
_DECODED_SQL = """
WITH m AS (SELECT kafka_partition, msg_offset,
                  CASE WHEN json_valid(decode(msg_value))
                       AND json_type(decode(msg_value)::JSON) = 'OBJECT'
                       THEN decode(msg_value)::JSON END AS j
           FROM play_messages),
d AS (SELECT kafka_partition, msg_offset, j ->> '$.song_id' AS song_id,
             CASE WHEN json_type(j, '$.timestamp') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  THEN CAST(j ->> '$.timestamp' AS DOUBLE) END AS event_seconds,
             j ->> '$.region' AS region, j ->> '$.action' AS action
      FROM m)
SELECT kafka_partition, msg_offset, song_id, event_seconds, region, action,
       make_timestamp(TRY_CAST(round(event_seconds * 1000000) AS BIGINT)) AT TIME ZONE 'UTC'
         AS event_time
FROM d"""

PLAY_MESSAGES_DECODE_SQL = _DECODED_SQL.strip()

PLAY_EVENTS_FILTER_SQL = f"SELECT * FROM ({PLAY_MESSAGES_DECODE_SQL}) WHERE action = 'play'"

PLAY_REGION_SONG_TOTALS_SQL = f"""
SELECT region, song_id, count(*) AS plays FROM ({PLAY_EVENTS_FILTER_SQL}) GROUP BY ALL"""

SONG_PLAY_COUNTS_ALL_SQL = f"""
WITH p AS (SELECT region, song_id,
                  CAST(floor(epoch_us(event_time) / 300000000) AS BIGINT) * 300000000 AS s
           FROM ({PLAY_EVENTS_FILTER_SQL}) WHERE event_time IS NOT NULL)
SELECT make_timestamp(s) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(s + 300000000) AT TIME ZONE 'UTC' AS window_end,
       region, song_id, count(*) AS count
FROM p GROUP BY ALL"""

TOP_SONGS_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, region, song_id, count, rn FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start, region
                                    ORDER BY count DESC, song_id ASC NULLS FIRST) AS INTEGER) AS rn
  FROM ({SONG_PLAY_COUNTS_ALL_SQL}))
WHERE rn <= 3"""


