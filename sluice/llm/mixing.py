"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target size: its weight's share of the whole, but at most
``most_copies`` times its own size; what exceeds that is shared out again.  A
document then takes part target / source size times on average.  The whole
copies of that number are certain; the fraction is the odds of one copy more.
Documents are ranked by random odds divided by these inclusion odds, and the
first of each source get the extra copy until the target is met.

Random numbers are hashes of id and text, so a rerun takes the same documents.
No source is ever sorted as a whole: sizes are summed over narrow ranges of
the rank, and only the range that meets the target is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import stored
from sluice.llm.words import word_count
from sluice.tables import read_table

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
#: Narrow ranges of the rank in each source.
RANGES = 4096
#: Documents of a source that may fill what is missing after the draw, which is less than one document.
FILLERS = 1000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float, most_copies: float) -> DataFrame:
    """Targets of the sources (``source``, ``source_size``), which are weighted in order of name, null last.

    Sources are filled in proportion to weight up to a common level; those
    that reach their limit first drop out, which raises the level of the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far, rest = (by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = (sizes.withColumn("weight", weight.cast("double"))
              .withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
              .withColumn("total", F.sum("source_size").over(everything) * total_share)
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(so_far), F.lit(0.0)))
                          / F.sum("weight").over(rest)))
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    return (levels.withColumn("level", F.max(fits).over(everything))
            .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target")))


def fill_gaps(chosen: DataFrame) -> DataFrame:
    """Where the next document was too large for what its source still lacks, give the extra copy to later ones that fit."""
    chosen = stored(chosen, "drawn")
    gaps = chosen.groupBy("source").agg((F.max("wanted") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("gap"))
    fitting = (chosen.join(gaps.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
               .where(~F.col("extra") & (F.col("odds") > 0) & F.col("size").between(1, F.col("gap"))))
    in_turn = Window.partitionBy("name").orderBy(F.xxhash64("row"), "row")
    fitting = fitting.select("name", "row", "size", "gap", F.row_number().over(in_turn).alias("turn")).where(F.col("turn") <= FILLERS)
    so_far = F.sum("size").over(Window.partitionBy("name").orderBy("turn"))
    added = fitting.withColumn("so_far", so_far).where("so_far <= gap").select("row", F.lit(True).alias("added")).distinct()
    return chosen.join(added, "row", "left").withColumn("extra", F.col("extra") | F.coalesce("added", F.lit(False))).drop("added")


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most_copies: float = MOST_COPIES, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``size`` measures a document.  The mix has ``total_share`` times the size
    of all documents.  Returns one row per input row: ``row`` (a hash of id and
    text), the id, ``size``, ``source``, ``source_size``, ``target`` (of its
    source) and ``copies``.  The copies of a source add up to its target, short
    by less than one of its documents.

    A null source is a source of its own.  A null text counts as its ``size``
    says.  Equal rows share one draw.
    """
    slim = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(id_column).alias("id"),
                       F.col(source_column).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    slim = stored(slim, "sizes")
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, total_share, most_copies), "targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = slim.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    joined = joined.withColumn("certain", F.floor(share)).withColumn("odds", share - F.floor(share))
    # random odds over inclusion odds; all ranks of a source share the inclusion odds, so a range of one is a range of the other
    random = (F.pmod(F.xxhash64("row", F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ranked = (joined.withColumn("range", F.floor(random * RANGES))
              .withColumn("rank", random / (1 - random) / F.greatest(F.col("odds") / (1 - F.col("odds")), F.lit(1e-12))))
    wanted = F.col("target") - F.col("certain") * F.col("source_size")
    ranges = ranked.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("source").alias("name"), F.col("range").alias("part"), "range_size",
                           F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("before"))
    ranked = ranked.join(ranges, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("part")))
    ranked = ranked.withColumn("wanted", wanted)
    inside = (F.col("before") < F.col("wanted")) & (F.col("before") + F.col("range_size") > F.col("wanted"))
    in_order = Window.partitionBy("source", "range").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, -1)
    edge = ranked.where(inside).withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)))
    extra = F.col("before") + F.col("size") <= F.col("wanted")
    clear = ranked.where(~inside).withColumn("extra", F.col("before") + F.col("range_size") <= F.col("wanted"))
    chosen = clear.unionByName(edge.withColumn("extra", extra))
    chosen = stored(fill_gaps(chosen.select(
        "row", "id", "size", "source", "source_size", "target", "wanted", "certain", "odds",
        (F.col("extra") & (F.col("odds") > 0)).alias("extra"))), "chosen")
    copies = (F.col("certain") + F.col("extra").cast("int")).cast("long")
    return chosen.select("row", F.col("id").alias(id_column), "size", F.col("source").alias(source_column), "source_size",
                         "target", copies.alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
