"""Row filters that clean a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.parsing import is_missing


def clean_ranges(df: DataFrame, rules: Mapping[str, tuple[float, float]],
                 keep_missing: bool = False) -> DataFrame:
    """Keep rows whose columns all lie in their inclusive ``(low, high)`` range.

    A missing value fails its rule unless ``keep_missing`` is set.  All rules
    form one conjunction, which Spark pushes into the scan when it can.
    """
    cond = F.lit(True)
    for column, (low, high) in rules.items():
        ok = F.col(column).between(F.lit(low), F.lit(high))
        if keep_missing:
            ok = ok | F.col(column).isNull()
        cond = cond & F.coalesce(ok, F.lit(False))
    return df.filter(cond)


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, or a floating-point NaN, in any of ``columns``."""
    columns = list(columns or df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(c, types[c])
    return df.filter(cond)
