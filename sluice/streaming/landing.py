"""Landing the message stream as a clean event table, and what grew in it from day to day.

Two queries read the topic.  One decodes messages and keeps each event once:
deliveries with equal bytes are repeats, however far apart they arrive, so
Spark's checkpointed state remembers a digest of every event.  The other sets
messages aside that give no event time.  Both write with Spark's file sink,
which lists the files of finished batches only, so a run that was stopped at
any point and started again ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.messages import decode_play_messages
from sluice.operators.ranking import top_n_per_group
from sluice.streaming.feeds import start_stateful

EVENT_SCHEMA = "song_id string, event_seconds double, region string, action string, event_time timestamp"
EVENT_COLUMNS = ("song_id", "event_seconds", "region", "action", "event_time")


def start_landing(messages: DataFrame, path: str) -> list[StreamingQuery]:
    """Land a stream of messages below ``path``: tables ``events`` and ``quarantine``, and their checkpoints.

    Quarantined messages keep their partition, offset and bytes, repeats included.
    """
    decoded = decode_play_messages(messages, keep=("kafka_partition", "msg_offset", "msg_value"))
    events = (decoded.filter(F.col("event_time").isNotNull()).withColumn("digest", F.unhex(F.sha2("msg_value", 256)))
              .dropDuplicates(["digest"]).select(*EVENT_COLUMNS))
    undecodable = decoded.filter(F.col("event_time").isNull()).select("kafka_partition", "msg_offset", "msg_value")
    return [start_stateful(rows.writeStream.format("parquet").outputMode("append").option("path", f"{path}/{name}")
                           .option("checkpointLocation", f"{path}/{name}-checkpoint").trigger(availableNow=True), messages.sparkSession)
            for name, rows in (("events", events), ("quarantine", undecodable))]


def rising_songs(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` songs of each region and UTC day with the largest gain in plays over the day before.

    A song without plays on the day before counts as 0 then; a region's day is
    left out if the region had no plays at all on the day before.  Regions are
    compared without surrounding spaces and in upper case.
    """
    plays = (events.filter((F.col("action") == "play") & F.col("region").isNotNull() & F.col("song_id").isNotNull())
             .groupBy(F.upper(F.trim("region")).alias("region"), F.to_date("event_time").alias("play_date"), "song_id")
             .agg(F.count(F.lit(1)).alias("plays")))
    none = F.lit(0).cast("long")
    both = (plays.select("region", "play_date", "song_id", "plays", none.alias("previous_plays"))
            .union(plays.select("region", F.date_add("play_date", 1), "song_id", none, "plays"))
            .groupBy("region", "play_date", "song_id")
            .agg(F.sum("plays").alias("plays"), F.sum("previous_plays").alias("previous_plays")))
    comparable = plays.select("region", F.date_add("play_date", 1).alias("play_date")).distinct()
    gains = both.join(comparable, ["region", "play_date"], "left_semi").withColumn("gain", F.col("plays") - F.col("previous_plays"))
    ranked = top_n_per_group(gains.filter("gain > 0"), ["region", "play_date"], [F.desc("gain"), F.asc("song_id")], n)
    return ranked.select("region", "play_date", F.col("rn").cast("int").alias("rn"), "song_id", "plays", "previous_plays", "gain")


# DuckDB spelling of the landed events and of the rising songs, given decoded messages as ``decoded_sql``.
def events_sql(decoded_sql: str) -> str:
    return f"""
SELECT any_value(song_id) AS song_id, any_value(event_seconds) AS event_seconds, any_value(region) AS region,
       any_value(action) AS action, any_value(event_time) AS event_time
FROM ({decoded_sql}) JOIN play_messages USING (kafka_partition, msg_offset)
WHERE event_time IS NOT NULL GROUP BY msg_value"""


def daily_gains_sql(decoded_sql: str) -> str:
    """The gain at each rank; which of several songs with equal gains is kept is open."""
    return f"""
WITH p AS (SELECT upper(trim(region)) AS region, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS play_date, song_id, count(*) AS plays
           FROM ({events_sql(decoded_sql)}) WHERE action = 'play' AND region IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL),
g AS (SELECT p.region, p.play_date, p.plays - coalesce(b.plays, 0) AS gain
      FROM p LEFT JOIN p b ON b.region = p.region AND b.song_id = p.song_id AND b.play_date = p.play_date - 1
      WHERE EXISTS (SELECT 1 FROM p d WHERE d.region = p.region AND d.play_date = p.play_date - 1))
SELECT * FROM (SELECT region, play_date, CAST(row_number() OVER (PARTITION BY region, play_date ORDER BY gain DESC) AS INTEGER) AS rn, gain
               FROM g WHERE gain > 0) WHERE rn <= 10"""
