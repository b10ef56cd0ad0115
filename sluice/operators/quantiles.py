"""Exact quantiles by distributed selection.

An exact quantile needs specific order statistics: for probability p over n
values, the values of rank floor((n-1)p) and the next one, interpolated
linearly.  Rather than gathering every distinct value into one buffer, each
rank is found by narrowing a value range:

1. one aggregation gives n, min and max per column;
2. each round counts the values of every open range in B buckets
   (one aggregation; only the bucket counts, min and max reach the driver,
   at most ``ranges * B`` rows), and each target rank moves into the bucket
   that holds it;
3. a target is resolved when its bucket holds a single distinct value.

The first round buckets on ``sign(x) * log1p(|x|)`` (clamped so infinities fall
in the end buckets), so a range spanning many orders of magnitude is cut into
buckets of bounded ratio; later rounds use equal-width buckets, which shrink
the range about B-fold per round.  Each round puts a range's smallest and
largest value in different buckets, so every round makes progress.  Every
round is a scan with a map-side partial aggregation, so no task holds more
than its own bucket counts, whatever the data size or skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.parsing import is_floating, nan_to_null
from sluice.session import shared_dir

BUCKETS = 1024
MAX_ROUNDS = 64


def numeric_values(df: DataFrame, column: str) -> Column:
    """The column as a double, with floating-point NaN as NULL."""
    c = F.col(column).cast("double")
    return nan_to_null(c) if is_floating(df.schema[column].dataType) else c


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, NULL with NULL; the key columns of ``left`` stay."""
    names = {k: f"__right_{k}" for k in keys}
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()])
    return left.join(right.withColumnsRenamed(names), same, how).drop(*names.values())


def _interpolate(lower: float, upper: float, frac: float) -> float:
    return lower if frac == 0 else lower + frac * (upper - lower)


def rank_targets(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    """For each probability: the two 0-based ranks to read and the interpolation weight."""
    out = []
    for p in probs:
        pos = (n - 1) * p
        k = int(math.floor(pos))
        out.append((k, min(k + 1, n - 1), pos - k))
    return out


def value_stats(df: DataFrame, columns: Sequence[str]) -> dict:
    """Count, min and max of the non-missing values of each column (one aggregation)."""
    row = df.agg(*[F.count(numeric_values(df, c)).alias(f"n{i}") for i, c in enumerate(columns)],
                 *[F.min(numeric_values(df, c)).alias(f"lo{i}") for i, c in enumerate(columns)],
                 *[F.max(numeric_values(df, c)).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    return row.asDict()


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    buckets: int = BUCKETS, stats: dict | None = None) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles of each column (NULL and NaN skipped).

    Returns ``{column: [value per probability]}``; a column without values
    gives ``None`` for every probability.  ``stats`` may pass the result of
    :func:`value_stats` when it is already known.
    """
    columns = list(columns)
    stats = stats or value_stats(df, columns)

    def values_in(ranges: list[tuple[int, float, float]] | None) -> DataFrame:
        """Values in long form (column index, value); with ``ranges``, only rows inside one."""
        source = df
        if ranges:
            inside = [F.col(columns[i]).cast("double").between(F.lit(lo), F.lit(hi))
                      for i, lo, hi in ranges]
            source = df.filter(reduce(lambda a, b: a | b, inside))
        return source.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("c"), numeric_values(df, c).alias("x"))
            for i, c in enumerate(columns)]))).filter(F.col("x").isNotNull())

    # open[(column, rank)] = [low, high, values below low]; found[(column, rank)] = value
    open_ranges: dict[tuple[int, int], list] = {}
    found: dict[tuple[int, int], float] = {}
    plans: dict[int, list[tuple[int, int, float]]] = {}
    for i in range(len(columns)):
        n = stats[f"n{i}"]
        if not n:
            continue
        plans[i] = rank_targets(n, probs)
        for k0, k1, _ in plans[i]:
            for r in (k0, k1):
                if stats[f"lo{i}"] == stats[f"hi{i}"]:
                    found[(i, r)] = float(stats[f"lo{i}"])
                else:
                    open_ranges[(i, r)] = [float(stats[f"lo{i}"]), float(stats[f"hi{i}"]), 0]

    log_scale = True
    for _ in range(MAX_ROUNDS):
        if not open_ranges:
            break
        # targets sharing a range are counted once; distinct ranges of a column never overlap
        ranges = sorted({(i, lo, hi) for (i, _), (lo, hi, _) in open_ranges.items()})
        # after the first round the open ranges are narrow: filter rows before expanding them
        rows = _bucket_counts(values_in(None if log_scale else ranges), ranges, buckets, log_scale)
        for (i, r), (lo, hi, below) in list(open_ranges.items()):
            rid = ranges.index((i, lo, hi))
            seen = below
            for b_rows in rows.get(rid, []):
                _, count, b_lo, b_hi = b_rows
                if r < seen + count:
                    if b_lo == b_hi:
                        found[(i, r)] = b_lo
                        del open_ranges[(i, r)]
                    else:
                        open_ranges[(i, r)] = [b_lo, b_hi, seen]
                    break
                seen += count
            else:
                raise RuntimeError("quantile rank outside its range")
        # after the first (log-scaled) round a range spans a bounded value ratio,
        # so equal-width buckets shrink it quickly
        log_scale = False
    if open_ranges:
        raise RuntimeError("exact quantile selection did not converge")

    out: dict[str, list[float | None]] = {}
    for i, c in enumerate(columns):
        if i not in plans:
            out[c] = [None for _ in probs]
            continue
        out[c] = [_interpolate(found[(i, k0)], found[(i, k1)], frac) for k0, k1, frac in plans[i]]
    return out


# finite doubles stay below 1456 on this scale; infinities lie past them
_LOG_LIMIT = 2000.0
# Makes the logarithm of the smallest positive double positive.
_LOG_OFFSET = 746.0


def _log_scale(v):
    """An increasing scale that tells all doubles apart by magnitude, tiny ones too."""
    if isinstance(v, Column):
        magnitude = F.when(v == 0, F.lit(0.0)).otherwise(F.ln(F.abs(v)) + F.lit(_LOG_OFFSET))
        return F.greatest(F.least(F.signum(v) * magnitude, F.lit(_LOG_LIMIT)), F.lit(-_LOG_LIMIT))
    if math.isinf(v):
        return math.copysign(_LOG_LIMIT, v)
    return math.copysign(math.log(abs(v)) + _LOG_OFFSET, v) if v else 0.0


def _bucket_counts(values: DataFrame, ranges: list[tuple[int, float, float]], buckets: int,
                   log_scale: bool) -> dict[int, list[tuple[int, int, float, float]]]:
    """Per range: (bucket, count, min, max) of the values inside it, by bucket.

    Buckets are equal-width in the value, or in its clamped log scale on the
    first round and for any range too wide for a finite width (infinities).
    """
    c, x = F.col("c"), F.col("x")
    rid = F.lit(None).cast("int")
    bucket = F.lit(None).cast("int")
    for k in reversed(range(len(ranges))):
        i, lo, hi = ranges[k]
        inside = (c == i) & (x >= F.lit(lo)) & (x <= F.lit(hi))
        use_log = log_scale or not math.isfinite(hi - lo)
        scale = _log_scale if use_log else (lambda v: v)
        s_lo, s_hi = scale(lo), scale(hi)
        width = s_hi - s_lo
        if width > 0 and math.isfinite(width):
            pos = ((scale(x) - F.lit(s_lo)) / F.lit(width) * F.lit(float(buckets))).cast("int")
            b = F.greatest(F.least(pos, F.lit(buckets - 1)), F.lit(0))
        else:
            b = F.when(x == F.lit(hi), F.lit(buckets - 1)).otherwise(F.lit(0))
        rid = F.when(inside, F.lit(k)).otherwise(rid)
        bucket = F.when(inside, b).otherwise(bucket)
    counted = (values.select(rid.alias("rid"), bucket.alias("b"), x)
                     .filter(F.col("rid").isNotNull())
                     .groupBy("rid", "b")
                     .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")))
    out: dict[int, list[tuple[int, int, float, float]]] = {}
    for row in counted.collect():
        out.setdefault(row["rid"], []).append((row["b"], row["n"], row["lo"], row["hi"]))
    for rows in out.values():
        rows.sort()
    return out


def grouped_exact_quantiles(df: DataFrame, by: Sequence[str], column: str, probs: Sequence[float],
                            buckets: int = BUCKETS, broadcast_limit: int = 100_000) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``column`` for each group of ``by``.

    Returns one row per group with at least one value: the ``by`` columns and
    ``quantiles`` (an array, one value per probability).  The selection runs
    as in :func:`exact_quantiles`, with the open ranges of all groups kept in a
    small DataFrame: each round joins the values to their group's open ranges
    (broadcast when there are at most ``broadcast_limit`` ranges), counts them
    per bucket with a partial aggregation, and moves every target rank into
    its bucket.  A hot group is spread like any other rows, and each round's
    state is checkpointed so the lineage stays short.
    """
    by = list(by)
    shared_dir(df.sparkSession)  # rounds are checkpointed to the shared folder
    vals = df.select(*by, numeric_values(df, column).alias("x")).filter(F.col("x").isNotNull())
    stats = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
                                  F.max("x").alias("hi"))
    # two target ranks per probability: floor((n-1)p) and the next one, capped at n-1
    specs = []
    for j, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(float(p))
        k = F.floor(pos).cast("long")
        specs.append(F.struct(F.lit(2 * j).alias("t"), k.alias("r")))
        specs.append(F.struct(F.lit(2 * j + 1).alias("t"),
                              F.least(k + 1, F.col("n") - 1).alias("r")))
    targets = (stats.select(*by, "n", "lo", "hi", F.inline(F.array(*specs)))
                    .select(*by, "n", "t", "r", "lo", "hi", F.lit(0).cast("long").alias("below"),
                            (F.col("lo") == F.col("hi")).alias("done"))
                    .checkpoint())
    keys = by + ["lo", "hi"]
    for round_no in range(MAX_ROUNDS):
        open_targets = targets.filter(~F.col("done"))
        ranges = open_targets.select(*keys).distinct()
        n_ranges = ranges.count()
        if n_ranges == 0:
            break
        if n_ranges <= broadcast_limit:
            ranges = F.broadcast(ranges)
        lo, hi, x = F.col("lo"), F.col("hi"), F.col("x")
        if round_no == 0:
            s_x, s_lo, s_hi = _log_scale(x), _log_scale(lo), _log_scale(hi)
        else:
            finite = F.isnotnull(hi - lo) & (F.abs(hi - lo) < F.lit(float("inf")))
            s_x = F.when(finite, x).otherwise(_log_scale(x))
            s_lo = F.when(finite, lo).otherwise(_log_scale(lo))
            s_hi = F.when(finite, hi).otherwise(_log_scale(hi))
        width = s_hi - s_lo
        pos = ((s_x - s_lo) / width * F.lit(float(buckets))).cast("int")
        bucket = F.when(width > 0, F.greatest(F.least(pos, F.lit(buckets - 1)), F.lit(0))) \
                  .otherwise(F.when(x == hi, F.lit(buckets - 1)).otherwise(F.lit(0)))
        counts = (null_safe_join(vals, ranges, by).filter((x >= lo) & (x <= hi))
                  .select(*keys, bucket.alias("b"), x)
                  .groupBy(*keys, "b")
                  .agg(F.count(F.lit(1)).alias("cnt"), F.min("x").alias("b_lo"),
                       F.max("x").alias("b_hi")))
        ordered = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("before", F.coalesce(F.sum("cnt").over(ordered), F.lit(0)))
        start = F.col("below") + F.col("before")
        moved = (null_safe_join(open_targets, counts, keys)
                 .filter((F.col("r") >= start) & (F.col("r") < start + F.col("cnt")))
                 .select(*by, "n", "t", "r", F.col("b_lo").alias("lo"), F.col("b_hi").alias("hi"),
                         start.alias("below"), (F.col("b_lo") == F.col("b_hi")).alias("done")))
        targets = targets.filter(F.col("done")).unionByName(moved).checkpoint()
    else:
        raise RuntimeError("grouped quantile selection did not converge")

    found = targets.groupBy(*by).agg(F.map_from_entries(F.collect_list(
        F.struct("t", "lo"))).alias("v"), F.first("n").alias("n"))
    quantiles = []
    for j, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        a, b = F.col("v")[2 * j], F.col("v")[2 * j + 1]
        quantiles.append(F.when(frac == 0, a).otherwise(a + frac * (b - a)))
    return found.select(*by, F.array(*quantiles).alias("quantiles"))


def grouped_medians(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Exact median of ``column`` for each group of ``by`` (NULL and NaN skipped), in one pass.

    Suits groups whose values repeat, such as prices: each distinct value is
    counted first, and only these counts are put in order, on disk if need be.
    Groups without values have no row.
    """
    counts = (df.select(*by, numeric_values(df, column).alias("x")).filter(F.col("x").isNotNull())
              .groupBy(*by, "x").agg(F.count(F.lit(1)).alias("n")))
    group = Window.partitionBy(*by)
    upto = F.sum("n").over(group.orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumn("upto", upto).withColumn("total", F.sum("n").over(group))
    # the values around the middle: one row, or two whose mean is the median
    middle = (2 * F.col("upto") >= F.col("total")) & (2 * (F.col("upto") - F.col("n")) <= F.col("total"))
    return placed.filter(middle).groupBy(*by).agg(F.avg("x").alias("median"))
