"""Message topics: subscribe, publish and replay.

Messages have the shape a broker delivers: ``kafka_partition``,
``msg_offset``, ``topic``, ``msg_key``, ``msg_value`` (bytes) and
``broker_ts``.  With the Kafka connector on the classpath the same jobs
read and write a topic (``fmt="kafka"``); otherwise a folder of Parquet
message files replays a recorded topic, one file per arrival slice so a
file stream delivers them in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# Messages in one file of a recorded topic, and files that a stream reads at a time, each in a task of its own.
SLICE_ROWS = 500_000
FILES_PER_BATCH = 8

MESSAGE_SCHEMA = StructType([
    StructField("msg_offset", LongType(), True),
    StructField("kafka_partition", IntegerType(), True),
    StructField("topic", StringType(), True),
    StructField("msg_key", BinaryType(), True),
    StructField("msg_value", BinaryType(), True),
    StructField("broker_ts", TimestampType(), True),
])


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("kafka_partition"),
                     "topic", F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                     F.col("timestamp").alias("broker_ts"))


def read_message_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                        topic: str | None = None, max_files_per_trigger: int | None = None,
                        options: dict | None = None,
                        starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to messages as a streaming DataFrame.

    ``fmt="kafka"``: ``source`` is the bootstrap server list and ``topic`` the
    subscription, read from ``starting_offsets`` (``earliest`` or ``latest``)
    on the first run; a restarted query resumes from its checkpoint.
    ``fmt="parquet"``: ``source`` is a replay folder, read from its first file.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        for k, v in options.items():
            reader = reader.option(k, v)
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(source)


def record_topic(messages: DataFrame, path: str, slice_rows: int = SLICE_ROWS, least_slices: int = 4 * FILES_PER_BATCH) -> str:
    """Write messages as a replay folder whose files hold them in order of arrival.

    A file stream takes older files first, so each slice is dated later than the
    one before it.  Returns ``path``.
    """
    slices = max(least_slices, messages.count() // slice_rows)
    ordered = messages.repartitionByRange(slices, "broker_ts", "kafka_partition", "msg_offset")
    ordered.sortWithinPartitions("broker_ts", "kafka_partition", "msg_offset").write.parquet(path)
    context = messages.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    written = sorted((f for f in files.listStatus(folder) if f.getPath().getName().startswith("part-")),
                     key=lambda f: f.getPath().getName())
    for k, file in enumerate(written):
        files.setTimes(file.getPath(), file.getModificationTime() - 1000 * (len(written) - k), -1)
    return path


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet",
                  topic: str | None = None) -> DataFrame:
    """Read all messages once, as a batch (same sources as the stream)."""
    if fmt == "kafka":
        raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", source)
               .option("subscribe", topic).option("startingOffsets", "earliest").load())
        return _from_kafka(raw)
    return spark.read.schema(MESSAGE_SCHEMA).format(fmt).load(source)


def publish_messages(messages: DataFrame, target: str, fmt: str = "parquet",
                     topic: str | None = None, mode: str = "append") -> None:
    """Write unkeyed messages (a ``msg_value`` bytes column) to a topic or a folder.

    For Kafka, ``target`` is the bootstrap server list; the broker assigns
    partitions and offsets.  For a folder, the rows are written as they are.
    """
    if fmt == "kafka":
        (messages.select(F.col("msg_value").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", target)
         .option("topic", topic).save())
        return
    messages.write.mode(mode).format(fmt).save(target)
