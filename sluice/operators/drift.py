"""How far the values of a column have moved away from a trusted baseline.

The distance of two distributions (Kolmogorov-Smirnov) is the largest
difference between their shares of values up to some number.  Values are
counted first, then cut into ranges that Spark spreads over its tasks: running
counts are made within each range, and the totals of the ranges before it are
added.  So neither a column nor a period is ever put in order by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.quantiles import numeric_values
from sluice.session import saved

# Distances beyond this many times sqrt(1/n + 1/m) arise by chance in one of a thousand comparisons.
DRIFT_LIMIT = 1.95


def distribution_distances(counts: DataFrame) -> DataFrame:
    """Distance between each period's values and the baseline's, for each ``column_name``.

    ``counts`` has one row per ``column_name``, ``period`` (NULL: the baseline)
    and value ``x``, which occurs ``n`` times.  Returns ``column_name``,
    ``period``, ``baseline_count`` and ``distance``; periods of a column
    without baseline values are left out.
    """
    # the range numbers are written with the rows, so that a task that is run again finds the same ones
    ranged = saved(counts.repartitionByRange("column_name", "x").withColumn("part", F.spark_partition_id()), "value-counts")
    base = F.when(F.col("period").isNull(), F.col("n")).otherwise(0)
    earlier = (Window.unboundedPreceding, -1)

    def before(size: str, *group: str) -> Column:
        return F.coalesce(F.sum(size).over(Window.partitionBy(*group).orderBy("part").rowsBetween(*earlier)), F.lit(0))

    sizes = ranged.groupBy("column_name", "part", "period").agg(F.sum("n").alias("size"))
    base_sizes = (ranged.groupBy("column_name", "part").agg(F.sum(base).alias("size"))
                  .select("column_name", "part", before("size", "column_name").alias("base_before"),
                          F.sum("size").over(Window.partitionBy("column_name")).alias("baseline_count")))
    offsets = (sizes.filter("period IS NOT NULL")
               .select("column_name", "part", "period", before("size", "column_name", "period").alias("before"),
                       F.sum("size").over(Window.partitionBy("column_name", "period")).alias("value_count"))
               .join(base_sizes, ["column_name", "part"]))

    part = Window.partitionBy("column_name", "part")
    upto = F.sum(base).over(part.orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    here = F.sum(base).over(Window.partitionBy("column_name", "part", "x"))
    own = F.sum("n").over(Window.partitionBy("column_name", "part", "period").orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    running = (ranged.withColumn("base_upto", upto).withColumn("base_here", here).filter("period IS NOT NULL")
               .withColumn("upto", own).join(offsets, ["column_name", "part", "period"]))

    def gap(own_count: Column, base_count: Column) -> Column:
        return F.abs((F.col("before") + own_count) / F.col("value_count")
                     - (F.col("base_before") + base_count) / F.col("baseline_count"))

    # between two of its values a period's share stands still, so the gap is largest at one of them or just before it
    largest = F.greatest(gap(F.col("upto"), F.col("base_upto")),
                         gap(F.col("upto") - F.col("n"), F.col("base_upto") - F.col("base_here")))
    return (running.filter("baseline_count > 0").groupBy("column_name", "period")
            .agg(F.first("baseline_count").alias("baseline_count"), F.max(largest).alias("distance")))


def column_drift(df: DataFrame, period: Column, baseline: Column, columns: Sequence[str]) -> DataFrame:
    """Compare the values of ``columns`` in every ``period`` with those of the rows where ``baseline`` holds.

    Returns one row per period outside the baseline and column, with
    ``value_count``, ``missing_count`` (NULL and NaN), ``distance`` and
    ``drifted``, which is true if chance hardly explains the distance.  Both
    are NULL if either side has no values.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), numeric_values(df, c).alias("x")) for c in columns])
    counts = (df.select(F.when(~baseline, period).alias("period"), baseline.alias("trusted"), F.inline(values))
              .filter("trusted OR period IS NOT NULL").groupBy("column_name", "period", "x").agg(F.count(F.lit(1)).alias("n")))
    counts = saved(counts, "values")
    known = F.col("x").isNotNull()
    periods = counts.filter("period IS NOT NULL").groupBy("period", "column_name").agg(
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("value_count"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("missing_count"))
    found = periods.join(distribution_distances(counts.filter(known)), ["column_name", "period"], "left")
    limit = DRIFT_LIMIT * F.sqrt(1 / F.col("value_count") + 1 / F.col("baseline_count"))
    return found.select("period", "column_name", "value_count", "missing_count", "distance",
                        F.when(F.col("distance").isNotNull(), F.col("distance") > limit).alias("drifted"))
