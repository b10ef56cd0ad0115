"""Working tables and connected components shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def even_position(df: DataFrame, column: str, parts: int = 1000) -> Column:
    """Where a number lies among those of a column, from 0 to ``parts`` at most; null counts as the lowest.

    Quantiles are evenly spaced, so a few numbers far from all others take up no more room than the rest.
    """
    edges = sorted(set(df.agg(F.percentile_approx(column, [k / parts for k in range(parts + 1)], 10 * parts)).first()[0] or []))
    if len(edges) < 2:
        return F.lit(0.0)
    known = F.array(*map(F.lit, edges))
    part = F.least(F.greatest(F.size(F.filter(known, lambda e: e <= F.col(column))) - 1, F.lit(0)), F.lit(len(edges) - 2))
    low, high = F.get(known, part), F.get(known, part + 1)
    return F.coalesce(part + F.least(F.greatest((F.col(column) - low) / (high - low), F.lit(0.0)), F.lit(1.0)), F.lit(0.0))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (two columns of numbers, a and b).

    Alternates two kinds of rounds until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Edges never become more numerous, and a long chain shortens by a constant
    factor each time.  Returns ``node`` and ``component`` for nodes with an edge.
    """
    def both(pairs: DataFrame) -> DataFrame:
        return pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    # finished once every node has one smaller neighbour at most, and that one has none
    while not edges.groupBy("a").count().where("count > 1").limit(1).isEmpty() or not (
            edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").limit(1).isEmpty()):
        least = both(edges).groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        wide = both(edges).join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = wide.where("a != b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = (wide.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct())
        edges = stored(near, "edges")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
