"""Micro-batch callbacks.

``foreachBatch`` hands every micro-batch to Python as a batch DataFrame.
The helpers here skip empty batches, persist a batch for the duration of
the callback (it is read more than once), and write per-batch results so a
retried batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sluice.operators.ranking import top_n_per_group

BatchFn = Callable[[DataFrame, int], None]

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PARTITIONS_PER_CORE = 2


def start_stateful(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query that keeps state, with its state in at most two partitions per core.

    Every batch loads and commits each partition of the state, however few rows
    it brings, so more partitions than the cores need only make batches slower.
    A restarted query keeps the partitions of its checkpoint.
    """
    partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    enough = STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(partitions), enough)))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)


def skip_empty(fn: BatchFn) -> BatchFn:
    """Wrap a batch callback so empty micro-batches are skipped."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                fn(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows under ``batch_id=<id>``, replacing that batch's earlier output."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def start_update_feed(counts: DataFrame, callback: BatchFn, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run ``counts`` in update mode, passing each batch's changed rows to ``callback``.

    Empty batches are skipped.  Progress is checkpointed, so a restarted query
    resumes after the last committed batch.
    """
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(skip_empty(callback)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return start_stateful(writer, counts.sparkSession)


def batch_top_n(batch: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` songs per window and region among the rows of one micro-batch.

    In update mode a batch holds only the counts that changed, so this ranks
    the changed counts, not the whole window.
    """
    ranked = top_n_per_group(batch, ["window_start", "region"], [F.desc("count"), F.asc("song_id")], n)
    return ranked.withColumn("rn", F.col("rn").cast("int"))


def latest_counts(feed: DataFrame) -> DataFrame:
    """The current count of each window, region and song from an update feed.

    Counts of a live window only grow, so the largest emitted value is the
    latest one.
    """
    return (feed.groupBy("window_start", "window_end", "region", "song_id")
                .agg(F.max("count").alias("count")))
