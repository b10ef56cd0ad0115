"""Declarative data-quality rules.

A rule describes a check; :func:`validate` evaluates a list of rules over a
table and returns one result row per rule.  Rules report and never filter.

Result columns: expectation, column_name, success, element_count,
missing_count, unexpected_count, unexpected_percent, observed_value.

* element_count counts all rows (repeats included);
* missing_count counts rows the rule cannot check (NULL, or NaN);
* unexpected_count counts checked values that break the rule, and
  unexpected_percent is 100 * unexpected / checked (NULL with nothing checked);
* success means no unexpected value (and, for uniqueness, nothing missing).

All value-level rules are evaluated in a single aggregation over the table;
a uniqueness rule adds one grouped count on its column, whose partial
aggregation keeps a hot key from landing whole in one task, and a quantile
rule finds its exact quantiles by distributed selection first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType)

from sluice.functions.parsing import is_floating, is_missing, nan_to_null
from sluice.operators.quantiles import exact_quantiles, grouped_exact_quantiles, null_safe_join

RESULT_SCHEMA = StructType([
    StructField("expectation", StringType(), True),
    StructField("column_name", StringType(), True),
    StructField("success", BooleanType(), True),
    StructField("element_count", LongType(), True),
    StructField("missing_count", LongType(), True),
    StructField("unexpected_count", LongType(), True),
    StructField("unexpected_percent", DoubleType(), True),
    StructField("observed_value", StringType(), True),
])


@dataclass(frozen=True)
class Rule:
    """One expectation; ``kind`` selects how it is evaluated."""
    expectation: str
    kind: str
    column: str | None = None
    params: dict = field(default_factory=dict)


def expect_column_values_to_be_between(column: str, min_value=None, max_value=None) -> Rule:
    return Rule("expect_column_values_to_be_between", "between", column,
                {"min": min_value, "max": max_value})


def expect_row_values_to_be_complete(columns: Sequence[str] | None = None) -> Rule:
    return Rule("expect_row_values_to_be_complete", "complete", None,
                {"columns": tuple(columns) if columns else None})


def expect_rows_to_meet_predicate(condition: str) -> Rule:
    """Every row meets a SQL condition; rows for which it is NULL count as missing."""
    return Rule("expect_rows_to_meet_predicate", "condition", None, {"condition": condition})


def expect_column_values_to_be_unique(column: str) -> Rule:
    return Rule("expect_column_values_to_be_unique", "unique", column)


def expect_column_pair_values_a_to_be_greater_than_or_equal_b(a: str, b: str) -> Rule:
    return Rule("expect_column_pair_values_a_to_be_greater_than_or_equal_b", "pair_ge",
                f"{a},{b}", {"a": a, "b": b})


def expect_table_row_count_to_be_between(min_value=None, max_value=None) -> Rule:
    return Rule("expect_table_row_count_to_be_between", "row_count", None,
                {"min": min_value, "max": max_value})


def expect_table_columns_to_match_ordered_list(columns: Sequence[str]) -> Rule:
    return Rule("expect_table_columns_to_match_ordered_list", "columns", None,
                {"columns": tuple(columns)})


def expect_column_quantile_values_to_be_between(column: str, quantiles: Sequence[float],
                                                ranges: Sequence[tuple[float, float]]) -> Rule:
    return Rule("expect_column_quantile_values_to_be_between", "quantiles", column,
                {"quantiles": tuple(quantiles), "ranges": tuple(tuple(r) for r in ranges)})


def failed_rules(df: DataFrame, rules: dict[str, str], output: str = "failed_rules") -> DataFrame:
    """Add the names of the rules that each row breaks, in the order of ``rules``.

    ``rules`` maps names to SQL conditions on the row's columns.  A rule is
    broken only if its condition is false: a missing value (NULL or NaN) that
    leaves it undecided breaks nothing.
    """
    row = F.struct("*").alias("__row")
    values = [nan_to_null(f.name).alias(f.name) if is_floating(f.dataType) else F.col(f.name) for f in df.schema]
    broken = F.array_compact(F.array(*[F.when(~F.expr(condition), F.lit(name)) for name, condition in rules.items()]))
    return df.select(row, *values).select("__row.*", broken.cast("array<string>").alias(output))


def split_by_rules(df: DataFrame, rules: dict[str, str], accepted_path: str, quarantine_path: str) -> None:
    """Write the rows that break no rule to one table and all others, with ``failed_rules``, to another."""
    checked = failed_rules(df, rules)
    checked.filter(F.size("failed_rules") == 0).drop("failed_rules").write.mode("overwrite").parquet(accepted_path)
    checked.filter(F.size("failed_rules") > 0).write.mode("overwrite").parquet(quarantine_path)


def _result(rule: Rule, success: Column, element: Column, missing: Column | None,
            unexpected: Column | None, checked: Column | None,
            observed: Column | None = None) -> Column:
    null_long = F.lit(None).cast("long")
    percent = (F.lit(None).cast("double") if unexpected is None else
               F.when(checked > 0, F.lit(100.0) * unexpected / checked))
    return F.struct(
        F.lit(rule.expectation).alias("expectation"),
        F.lit(rule.column).cast("string").alias("column_name"),
        success.alias("success"),
        element.cast("long").alias("element_count"),
        (null_long if missing is None else missing.cast("long")).alias("missing_count"),
        (null_long if unexpected is None else unexpected.cast("long")).alias("unexpected_count"),
        percent.cast("double").alias("unexpected_percent"),
        (F.lit(None).cast("string") if observed is None else observed.cast("string"))
        .alias("observed_value"),
    )


def _quantile_result(rule: Rule, n: Column, m: Column, q: Column) -> Column:
    """Result of a quantile rule from the row count, missing count and found quantiles."""
    ranges = rule.params["ranges"]
    outside = [F.when(~q[i].between(F.lit(lo), F.lit(hi)) | q[i].isNull(), 1).otherwise(0)
               for i, (lo, hi) in enumerate(ranges)]
    u = reduce(lambda x, y: x + y, outside)
    observed = F.array_join(F.transform(q, lambda v: v.cast("string")), ", ")
    return _result(rule, u == 0, n, m, u, F.lit(len(ranges)), observed)


def _value_rule(df: DataFrame, rule: Rule, idx: int) -> tuple[list[Column], Column]:
    """Aggregates for a rule and the result struct built from them."""
    n = F.col("__rows")
    types = {f.name: f.dataType for f in df.schema.fields}
    p = f"__r{idx}_"
    if rule.kind == "between":
        c = F.col(rule.column)
        lo, hi = rule.params["min"], rule.params["max"]
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (c < F.lit(lo))
        if hi is not None:
            bad = bad | (c > F.lit(hi))
        miss = is_missing(c, types[rule.column])
        aggs = [F.count_if(miss).alias(p + "m"), F.count_if(~miss & bad).alias(p + "u")]
        m, u = F.col(p + "m"), F.col(p + "u")
        return aggs, _result(rule, u == 0, n, m, u, n - m)
    if rule.kind == "complete":
        cols = rule.params["columns"] or df.columns
        any_missing = reduce(lambda a, b: a | b, [is_missing(c, types[c]) for c in cols])
        aggs = [F.count_if(any_missing).alias(p + "u")]
        u = F.col(p + "u")
        return aggs, _result(rule, u == 0, n, None, u, n)
    if rule.kind == "condition":
        met = F.expr(rule.params["condition"])
        aggs = [F.count_if(met.isNull()).alias(p + "m"), F.count_if(~met).alias(p + "u")]
        m, u = F.col(p + "m"), F.col(p + "u")
        return aggs, _result(rule, u == 0, n, m, u, n - m)
    if rule.kind == "pair_ge":
        a, b = rule.params["a"], rule.params["b"]
        miss = is_missing(a, types[a]) | is_missing(b, types[b])
        aggs = [F.count_if(miss).alias(p + "m"),
                F.count_if(~miss & (F.col(a) < F.col(b))).alias(p + "u")]
        m, u = F.col(p + "m"), F.col(p + "u")
        return aggs, _result(rule, u == 0, n, m, u, n - m)
    if rule.kind == "row_count":
        lo, hi = rule.params["min"], rule.params["max"]
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (n >= F.lit(lo))
        if hi is not None:
            ok = ok & (n <= F.lit(hi))
        return [], _result(rule, ok, n, None, None, None, n.cast("string"))
    if rule.kind == "columns":
        expected = list(rule.params["columns"])
        ok = F.lit(df.columns == expected)
        return [], _result(rule, ok, n, None, None, None, F.lit(",".join(df.columns)))
    if rule.kind == "quantiles":
        c = nan_to_null(F.col(rule.column).cast("double"))
        found = exact_quantiles(df, [rule.column], rule.params["quantiles"])[rule.column]
        aggs = [F.count_if(c.isNull()).alias(p + "m")]
        q = F.array(*[F.lit(v).cast("double") for v in found])
        return aggs, _quantile_result(rule, n, F.col(p + "m"), q)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def _unique_rule(df: DataFrame, rule: Rule, by: Sequence[str] = ()) -> DataFrame:
    c = rule.column
    by = list(by)
    types = {f.name: f.dataType for f in df.schema.fields}
    per_key = (df.select(*by, F.col(c).alias("k"), is_missing(c, types[c]).alias("miss"))
                 .groupBy(*by, "k", "miss").agg(F.count(F.lit(1)).alias("n")))
    totals = per_key.groupBy(*by).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("miss"), F.col("n")).otherwise(0)).alias("m"),
        F.sum(F.when(~F.col("miss") & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("u"))
    rows = F.coalesce(F.col("rows"), F.lit(0))
    m, u = F.coalesce(F.col("m"), F.lit(0)), F.coalesce(F.col("u"), F.lit(0))
    res = _result(rule, (u == 0) & (m == 0), rows, m, u, rows - m)
    return totals.select(*by, res.alias("r"))


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` on ``df``; one result row per rule, in rule order."""
    value_rules = [(i, r) for i, r in enumerate(rules) if r.kind != "unique"]
    parts: list[tuple[int, DataFrame]] = []
    if value_rules:
        aggs, structs = [F.count(F.lit(1)).alias("__rows")], []
        for i, r in value_rules:
            a, s = _value_rule(df, r, i)
            aggs += a
            structs.append(F.struct(F.lit(i).alias("__order"), s.alias("r")))
        one = df.agg(*aggs)
        parts.append((0, one.select(F.inline(F.array(*structs)))))
    for i, r in enumerate(rules):
        if r.kind == "unique":
            parts.append((i, _unique_rule(df, r).select(F.lit(i).alias("__order"), "r")))
    combined = reduce(lambda a, b: a.unionByName(b), [p for _, p in parts])
    return (combined.orderBy("__order").select("r.*")
            .select(*[F.col(f.name).cast(f.dataType) for f in RESULT_SCHEMA.fields]))


def validate_by(df: DataFrame, rules: Sequence[Rule], by: dict[str, Column]) -> DataFrame:
    """Evaluate ``rules`` separately for each group; one row per group and rule.

    ``by`` names the group keys and the expressions that compute them (such as
    the day of a timestamp); table-level rules still see the table's own
    columns.  Output: the key columns, then the result columns, ordered by
    key and rule.  Value rules share one grouped aggregation, a uniqueness
    rule groups on (keys, value), and a quantile rule finds its quantiles per
    group by distributed exact selection.
    """
    names = list(by)
    keyed = df.select(*df.columns, *[expr.alias(name) for name, expr in by.items()])
    parts = []
    value_rules = [(i, r) for i, r in enumerate(rules) if r.kind not in ("unique", "quantiles")]
    if value_rules:
        aggs, structs = [F.count(F.lit(1)).alias("__rows")], []
        for i, r in value_rules:
            a, s = _value_rule(df, r, i)
            aggs += a
            structs.append(F.struct(F.lit(i).alias("__order"), s.alias("r")))
        grouped = keyed.groupBy(*names).agg(*aggs)
        parts.append(grouped.select(*names, F.inline(F.array(*structs))))
    for i, r in enumerate(rules):
        if r.kind == "unique":
            parts.append(_unique_rule(keyed, r, names).select(*names, F.lit(i).alias("__order"), "r"))
        elif r.kind == "quantiles":
            c = nan_to_null(F.col(r.column).cast("double"))
            base = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("__rows"),
                                             F.count_if(c.isNull()).alias("__m"))
            found = grouped_exact_quantiles(keyed, names, r.column, r.params["quantiles"])
            empty = F.array(*[F.lit(None).cast("double") for _ in r.params["quantiles"]])
            q = F.coalesce(F.col("quantiles"), empty)
            res = _quantile_result(r, F.col("__rows"), F.col("__m"), q)
            parts.append(null_safe_join(base, found, names, "left")
                         .select(*names, F.lit(i).alias("__order"), res.alias("r")))
    combined = reduce(lambda a, b: a.unionByName(b), parts)
    return (combined.orderBy(*names, "__order").select(*names, "r.*")
            .select(*names, *[F.col(f.name).cast(f.dataType) for f in RESULT_SCHEMA.fields]))
