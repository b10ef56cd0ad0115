"""The streaming jobs as functions of ``(spark, data_dir)``.

Each job subscribes to the recorded play topic (the ``play_messages``
table replayed as a file stream from its earliest message), runs until all
available messages are processed, and returns its result table.
Checkpoints and outputs live below the shared folder of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.session import is_directory, new_work_path, use_utc
from sluice.sources.messages import FILES_PER_BATCH, read_message_stream, record_topic
from sluice.streaming.counts import decoded_plays, event_time_counts, processing_time_counts
from sluice.streaming.feeds import batch_top_n, latest_counts, start_update_feed, write_batch
from sluice.streaming.health import latest_health, start_health_feed
from sluice.streaming.landing import EVENT_SCHEMA, rising_songs, start_landing
from sluice.streaming.leaderboard import TrendingLeaderboard
from sluice.tables import PLAY_MESSAGES, read_table

COUNT_COLUMNS = ("window_start timestamp, window_end timestamp, region string, song_id string, "
                 "count bigint")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table written by a stream, or an empty table when no batch wrote it."""
    if is_directory(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded topic as a stream: messages in order of arrival, a bounded number of them in each batch."""
    use_utc(spark)
    path = record_topic(read_table(spark, data_dir, PLAY_MESSAGES), new_work_path(spark, "topic"))
    return read_message_stream(spark, path, max_files_per_trigger=FILES_PER_BATCH)


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_plays(_topic(spark, data_dir))


def _record(path: str):
    return lambda batch, batch_id: write_batch(batch, path, batch_id)


def song_play_counts_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final play counts per event-time window, region and song; events >10 min late dropped."""
    base = new_work_path(spark, "song-counts-event-time")
    query = start_update_feed(event_time_counts(_source(spark, data_dir)), _record(f"{base}/feed"),
                              f"{base}/checkpoint")
    query.awaitTermination()
    feed = read_or_empty(spark, f"{base}/feed", COUNT_COLUMNS + ", batch_id bigint")
    return latest_counts(feed)


def song_play_counts_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running play counts per arrival (processing-time) window, region and song."""
    base = new_work_path(spark, "song-counts-processing-time")
    query = start_update_feed(processing_time_counts(_source(spark, data_dir)),
                              _record(f"{base}/feed"), f"{base}/checkpoint")
    query.awaitTermination()
    feed = read_or_empty(spark, f"{base}/feed", COUNT_COLUMNS + ", batch_id bigint")
    return latest_counts(feed)


def song_counts_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty micro-batch's changed event-time window counts, with its batch id."""
    base = new_work_path(spark, "song-counts-feed")
    query = start_update_feed(event_time_counts(_source(spark, data_dir)), _record(f"{base}/feed"),
                              f"{base}/checkpoint")
    query.awaitTermination()
    return read_or_empty(spark, f"{base}/feed", COUNT_COLUMNS + ", batch_id bigint")


def trending_songs_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three per window and region among each micro-batch's changed counts.

    This ranks what changed in a batch, as a per-batch console report would;
    the true standings are kept by :func:`trending_songs_live`.
    """
    base = new_work_path(spark, "trending-per-batch")

    def rank(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_top_n(batch, 3), f"{base}/ranked", batch_id)

    query = start_update_feed(processing_time_counts(_source(spark, data_dir)), rank,
                              f"{base}/checkpoint")
    query.awaitTermination()
    return read_or_empty(spark, f"{base}/ranked", COUNT_COLUMNS + ", rn int, batch_id bigint")


def trending_songs_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true top three songs per region and 5-minute event-time window, from the stream."""
    base = new_work_path(spark, "trending-live")
    board = TrendingLeaderboard(base)
    board.start(_source(spark, data_dir), f"{base}/checkpoint").awaitTermination()
    return board.table(spark)


def play_events_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean event table landed from the message stream: each event once, undecodable messages set aside."""
    base = new_work_path(spark, "play-events")
    for query in start_landing(_topic(spark, data_dir), base):
        query.awaitTermination()
    return read_or_empty(spark, f"{base}/events", EVENT_SCHEMA)


def rising_songs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten songs per region and day whose plays grew most since the day before."""
    return rising_songs(play_events_landing(spark, data_dir))


def play_stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message volume, undecodable messages and delivery delay per five minutes, as published for a dashboard."""
    base = new_work_path(spark, "stream-health")
    start_health_feed(_topic(spark, data_dir), f"{base}/feed", f"{base}/checkpoint").awaitTermination()
    return latest_health(read_or_empty(spark, f"{base}/feed", "msg_value binary, batch_id bigint"))
