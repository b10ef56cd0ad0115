"""The live leaderboard: true top three songs per region and 5-minute window.

Running counts per (window, region, song) are kept by Spark's stateful
aggregation, checkpointed with the query, so every event counts exactly
once however late it arrives.  In update mode each micro-batch delivers the
current totals of the groups that changed.  Because counts only grow, the
new top three of a window is the top three of its previous top three
together with the changed totals: a song that is neither cannot overtake
them.  Each batch therefore reads only the last ranking of the windows it
touched, merges the changed totals, ranks, and writes these windows to a folder
of its own; a window's ranking is the one from its newest batch.  Every
``WHOLE_EVERY`` batches the whole board is written down, so no batch reads more
than that many folders, however long the stream has been running.

Merging totals is idempotent, so a batch retried after a failure leaves
the same table, and a query stopped and restarted from its checkpoint ends
where an uninterrupted one would.  As nothing is ever late, the count state
is never evicted; it holds one row per group (not per event), which the
RocksDB state store provider keeps on disk at scale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.plays import rank_top_songs
from sluice.session import folder_names
from sluice.streaming.feeds import skip_empty, start_stateful

BOARD_COLUMNS = ["window_start", "window_end", "region", "song_id", "count", "rn"]
BOARD_SCHEMA = ("window_start timestamp, window_end timestamp, region string, song_id string, "
                "count bigint, rn int")
WHOLE_EVERY = 20
KEY_COLUMNS = ["window_start", "window_end", "region", "song_id"]


def running_counts(plays: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Running play counts per event-time window, region and song (no lateness limit)."""
    return (plays.filter(F.col("event_time").isNotNull())
                 .groupBy(F.window("event_time", duration).alias("w"), "region", "song_id")
                 .agg(F.count(F.lit(1)).alias("count"))
                 .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "region", "song_id", "count"))


class TrendingLeaderboard:
    """A durable top-N table kept current from a stream of decoded play events."""

    def __init__(self, path: str, n: int = 3, duration: str = "5 minutes"):
        self.board_path = f"{path}/leaderboard"
        self.whole_path = f"{path}/leaderboard-whole"
        self.n = n
        self.duration = duration

    def merge(self, changed: DataFrame, batch_id: int) -> None:
        """Rank the windows that one micro-batch of running totals changes, and write them as its own folder.

        Earlier batches are only read, so a batch that died while writing
        loses nothing: its retry replaces what it left behind.
        """
        candidates = changed.select(*KEY_COLUMNS, "count")
        touched = candidates.select("window_start", "region").distinct()
        earlier = self.newest(changed.sparkSession, batch_id)
        if earlier is not None:
            same = F.col("window_start").eqNullSafe(F.col("w")) & F.col("region").eqNullSafe(F.col("r"))
            touched = touched.withColumnsRenamed({"window_start": "w", "region": "r"})
            candidates = candidates.unionByName(earlier.join(touched, same, "left_semi").select(*KEY_COLUMNS, "count"))
        totals = candidates.groupBy(*KEY_COLUMNS).agg(F.max("count").alias("count"))
        rank_top_songs(totals, self.n).write.mode("overwrite").parquet(f"{self.board_path}/batch_id={batch_id}")
        spark = changed.sparkSession
        if len(self.folders(spark, batch_id + 1)) > WHOLE_EVERY:
            self.newest(spark, batch_id + 1).write.mode("overwrite").parquet(f"{self.whole_path}/batch_id={batch_id}")

    def folders(self, spark: SparkSession, before: int | None = None) -> list[str]:
        """The last whole board (before the given batch) and what later batches changed."""
        def batches(path: str) -> list[int]:
            found = [int(name.removeprefix("batch_id=")) for name in folder_names(spark, path) if name.startswith("batch_id=")]
            return sorted(b for b in found if before is None or b < before)
        whole = batches(self.whole_path)[-1:]
        later = [b for b in batches(self.board_path) if not whole or b > whole[0]]
        return [f"{self.whole_path}/batch_id={b}" for b in whole] + [f"{self.board_path}/batch_id={b}" for b in later]

    def newest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Each window's ranking from the last batch (before the given one) that changed it."""
        folders = self.folders(spark, before)
        if not folders:
            return None
        boards = [spark.read.schema(BOARD_SCHEMA).parquet(f).withColumn("batch_id", F.lit(int(f.rpartition("=")[2]))) for f in folders]
        board = reduce(DataFrame.union, boards)
        last = F.max("batch_id").over(Window.partitionBy("window_start", "region"))
        return board.withColumn("last", last).where("batch_id = last").select(*BOARD_COLUMNS)

    def start(self, plays: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run the stream of play events into the leaderboard."""
        writer = (running_counts(plays, self.duration).writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(skip_empty(self.merge)))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return start_stateful(writer, plays.sparkSession)

    def table(self, spark: SparkSession) -> DataFrame:
        """The current leaderboard: window_start, window_end, region, song_id, count, rn."""
        board = self.newest(spark)
        return spark.createDataFrame([], BOARD_SCHEMA) if board is None else board
