"""Running play counts per window, region and song."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.messages import decode_play_messages
from sluice.sources.messages import read_message_stream

WINDOW = "5 minutes"
LATENESS = "10 minutes"


def play_stream(spark: SparkSession, source: str, fmt: str = "parquet", topic: str | None = None,
                max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Decoded play events (action exactly ``play``) of a message stream.
    """
    return decoded_plays(read_message_stream(spark, source, fmt, topic, max_files_per_trigger, options))


def decoded_plays(messages: DataFrame) -> DataFrame:
    """Decoded play events of messages, with their arrival time ``broker_ts``."""
    decoded = decode_play_messages(messages, keep=("kafka_partition", "msg_offset", "broker_ts"))
    return decoded.filter(F.col("action") == "play")


def _flatten(grouped: DataFrame) -> DataFrame:
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "region", "song_id", "count")


def event_time_counts(plays: DataFrame, lateness: str = LATENESS, duration: str = WINDOW) -> DataFrame:
    """Counts per event-time window, dropping events later than ``lateness``.

    The watermark trails the largest event time seen by ``lateness``; window
    state older than the watermark is freed, and events for such windows are
    not counted.
    """
    return _flatten(plays.filter(F.col("event_time").isNotNull())
                    .withWatermark("event_time", lateness)
                    .groupBy(F.window("event_time", duration).alias("w"), "region", "song_id")
                    .agg(F.count(F.lit(1)).alias("count")))


def processing_time_counts(plays: DataFrame, duration: str = WINDOW,
                           keep_state: str = "1 minute") -> DataFrame:
    """Counts per arrival window, the window being taken from the processing time.

    Arrival time only moves forward, so no event is ever late; the watermark on
    it (``keep_state`` behind the latest batch time) only frees the state of
    windows that can no longer change.
    """
    arrived = (plays.withColumn("arrival_time", F.current_timestamp())
               .withWatermark("arrival_time", keep_state))
    return _flatten(arrived.groupBy(F.window("arrival_time", duration).alias("w"),
                                    "region", "song_id")
                    .agg(F.count(F.lit(1)).alias("count")))
