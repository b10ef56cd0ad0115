"""Shards of near equal size whose documents have similar metadata.

The documents are cut in two again and again, each part along the dimension in
which it is widest, at the weighted median (or the quantile that suits an odd
number of shards).  Medians come from two rounds of weighted histograms, so no
task ever holds a part as a whole.

Documents with equal texts are one point and stay together, unless they fill
a good part of a shard; such a group is cut into several points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import even_position, stored
from sluice.tables import read_table

BINS = 4096
#: A group of equal texts may take this part of a shard before it is cut.
LARGEST_PART = 1 / 16
#: Documents of a shard are numbered in so many runs.
RUNS = 64
#: Bytes that a document takes besides its text.
ROW_BYTES = 16


def document_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def unit_hash(*columns: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def cut_places(parts: DataFrame, points: DataFrame, places: Column) -> DataFrame:
    """Where to cut each part (``first``, ``count``, ``dim``, ``low``, ``width``, ``total``): the columns ``first``, ``dim``, ``cut``."""
    wanted = F.col("total") * F.floor(F.col("count") / 2) / F.col("count")
    found = parts.select("first", "dim", "low", "width", wanted.alias("wanted"), F.lit(0.0).alias("done"))
    for _ in range(2):
        bin_no = F.floor((F.get(places, F.col("dim")) - F.col("low")) / F.col("width") * BINS)
        bins = (points.join(found, "first").withColumn("bin", bin_no).where(F.col("bin").between(0, BINS - 1))
                .groupBy("first", "bin", "dim", "low", "width", "wanted", "done").agg(F.sum("weight").alias("weight")))
        so_far = F.sum("weight").over(Window.partitionBy("first").orderBy("bin")) + F.col("done")
        over = bins.withColumn("so_far", so_far).where("so_far >= wanted")
        next_one = F.row_number().over(Window.partitionBy("first").orderBy("bin"))
        found = over.withColumn("at", next_one).where("at = 1").select(
            "first", "dim", (F.col("low") + F.col("bin") * F.col("width") / BINS).alias("low"),
            (F.col("width") / BINS).alias("width"), "wanted", (F.col("so_far") - F.col("weight")).alias("done"), "so_far")
    upper = F.col("so_far") - F.col("wanted") < F.col("wanted") - F.col("done")
    return found.select("first", "dim", F.when(upper, F.col("low") + F.col("width")).otherwise(F.col("low")).alias("cut"))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Put ``docs`` (``doc_id``, ``text``, ``lang``, ``source``) into shards of near equal bytes.

    The number of shards is given, or follows from the bytes that one should
    hold.  Returns one row per input row: ``doc_id``, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, its number within the shard from 0.

    Null texts count as empty and null metadata as equal.  A document larger
    than a shard gets one of its own at best.
    """
    text = F.coalesce("text", F.lit(""))
    slim = stored(docs.select("doc_id", document_bytes(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"),
                              F.xxhash64(text).alias("key"), F.crc32(F.coalesce("source", F.lit(""))).alias("source"),
                              F.crc32(F.coalesce("lang", F.lit(""))).alias("lang")), "slim")
    total = slim.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, -(-total // target_bytes))
    largest = max(1.0, total / shards * LARGEST_PART)
    # fewer than shards / LARGEST_PART groups can be as large as that
    large = slim.groupBy("key").agg(F.sum("size").alias("group_size")).where(F.col("group_size") > largest)
    pieces = F.coalesce(F.ceil(F.col("group_size") / largest), F.lit(1))
    slim = (slim.join(F.broadcast(stored(large, "large")), "key", "left")
            .withColumn("piece", F.pmod(F.xxhash64("doc_id", F.lit(1)), pieces)).drop("group_size"))
    apart = unit_hash(F.col("key"), F.col("piece"))
    points = slim.groupBy("key", "piece").agg(
        F.sum("size").cast("double").alias("weight"), F.min("size").alias("size"), F.min("doc_id").alias("id"),
        F.min("source").alias("source"), F.min("lang").alias("lang"))
    points = stored(points, "groups")
    category = lambda c: F.floor(F.col(c) / (1 << 24)) + apart
    points = stored(points.select("key", "piece", "weight", F.array(
        even_position(points, "id") + apart, F.log2(F.col("size") + apart), category("source"), category("lang")).alias("places")),
        "points")
    names = range(4)
    spans = points.agg(*[(F.max(F.get("places", F.lit(i))) - F.min(F.get("places", F.lit(i)))).alias(f"d{i}") for i in names]).first()
    placed = points.withColumn("first", F.lit(0)).withColumn("count", F.lit(shards))
    left = shards
    while left > 1:
        open_parts = placed.where("count > 1")
        ends = open_parts.groupBy("first", "count").agg(F.sum("weight").alias("total"), *[
            f(F.get("places", F.lit(i))).alias(f"{n}{i}") for i in names for f, n in ((F.min, "low"), (F.max, "high"))])
        widths = F.array(*[(F.col(f"high{i}") - F.col(f"low{i}")) / float(spans[i] or 1) for i in names])
        dim = (F.array_position(widths, F.array_max(widths)) - 1).cast("int")
        low, high = (F.get(F.array(*[F.col(f"{n}{i}") for i in names]), F.col("dim")) for n in ("low", "high"))
        parts = stored(ends.withColumn("dim", dim).select(
            "first", "count", "total", "dim", low.alias("low"), ((high - low) * (1 + 1e-9) + 1e-12).alias("width")), "parts")
        cuts = stored(cut_places(parts, open_parts.select("first", "places", "weight"), F.col("places")), "cuts")
        half = F.floor(F.col("count") / 2).cast("int")
        upper = F.coalesce(F.get("places", F.col("dim")) >= F.col("cut"), F.lit(False)) & (F.col("count") > 1)
        placed = placed.join(cuts, "first", "left").select(
            "key", "piece", "weight", "places", F.when(upper, F.col("first") + half).otherwise(F.col("first")).alias("first"),
            F.when(F.col("count") == 1, 1).when(upper, F.col("count") - half).otherwise(half).alias("count"))
        left = -(-left // 2)
    sharded = slim.join(placed.select("key", "piece", F.col("first").alias("shard")), ["key", "piece"])
    sharded = stored(sharded.select("doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id", "key"), F.lit(RUNS)).alias("run")), "sharded")
    runs = sharded.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slot = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")) - 1 + F.col("before")
    return (sharded.join(runs.withColumn("before", before).drop("n"), ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 40 shards of near equal bytes."""
    sharded = shard_documents(read_table(spark, data_dir, "documents"), shards=40)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
