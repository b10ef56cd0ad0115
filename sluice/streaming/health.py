"""Figures on the health of the message stream, published for a live dashboard.

Messages are counted per five minutes of arrival.  Spark's checkpointed state
holds one small row per window, so a restarted run counts nothing twice.
Each batch publishes the windows it changed as JSON messages; a window's last
message holds its current figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.messages import decode_play_messages
from sluice.sources.messages import publish_messages
from sluice.streaming.feeds import start_update_feed

HEALTH_SCHEMA = ("window_start timestamp, window_end timestamp, messages bigint, undecodable bigint, plays bigint, "
                 "late bigint, avg_delay double, max_delay double")
LATE_SECONDS = 600


def stream_health(messages: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Volume, undecodable messages, plays and delivery delay (seconds) per window of arrival time, batch or stream."""
    decoded = decode_play_messages(messages, keep=("broker_ts",))
    delay = (F.unix_micros("broker_ts") - F.unix_micros("event_time")) / F.lit(1e6)
    found = decoded.withColumn("delay", delay).groupBy(F.window("broker_ts", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("event_time").isNull()).alias("undecodable"),
        F.count_if(F.col("action") == "play").alias("plays"), F.count_if(F.col("delay") > LATE_SECONDS).alias("late"),
        F.avg("delay").alias("avg_delay"), F.max("delay").alias("max_delay"))
    return found.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *found.columns[1:])


def start_health_feed(messages: DataFrame, target: str, checkpoint: str, fmt: str = "parquet", topic: str | None = None) -> StreamingQuery:
    """Publish the changed windows of each batch as JSON, to a folder or a topic.

    In a folder, a repeated batch replaces what it published before.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        encoded = batch.select(F.encode(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), "UTF-8").alias("msg_value"))
        where = target if fmt == "kafka" else f"{target}/batch_id={batch_id}"
        publish_messages(encoded, where, fmt, topic, mode="overwrite")

    return start_update_feed(stream_health(messages), publish, checkpoint)


def latest_health(published: DataFrame) -> DataFrame:
    """The current figures of each window from its published messages; the one that counts most messages is the last."""
    read = published.select(F.from_json(F.col("msg_value").cast("string"), HEALTH_SCHEMA).alias("w")).select("w.*")
    return (read.groupBy("window_start").agg(F.max_by(F.struct(*read.columns), "messages").alias("w")).select("w.*"))


def health_sql(decoded_sql: str) -> str:
    """DuckDB spelling of the figures, given decoded messages."""
    return f"""
WITH d AS (SELECT action, event_time, epoch_us(broker_ts) // 300000000 * 300000000 AS s,
                  (epoch_us(broker_ts) - epoch_us(event_time)) / 1e6 AS delay
           FROM ({decoded_sql}) JOIN play_messages USING (kafka_partition, msg_offset))
SELECT make_timestamp(s) AT TIME ZONE 'UTC' AS window_start, make_timestamp(s + 300000000) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS messages, count(*) - count(event_time) AS undecodable, count(*) FILTER (action = 'play') AS plays,
       count(*) FILTER (delay > 600) AS late, avg(delay) AS avg_delay, max(delay) AS max_delay
FROM d GROUP BY s"""
