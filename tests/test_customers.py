"""Customer analytics and trip quarantine against DuckDB."""

import pytest

from sluice.operators.quality import split_by_rules


def test_missing_values_break_no_rule(spark, tmp_path):
    rows = [(1, float("nan"), "a"), (2, 5.0, None), (3, -1.0, "b"), (3, -1.0, "b"), (None, 1.0, "c")]
    rules = {"positive": "x > 0", "known": "id < 3 OR name = 'c'", "small": "x < 2"}
    split_by_rules(spark.createDataFrame(rows, "id int, x double, name string"), rules, f"{tmp_path}/ok", f"{tmp_path}/bad")
    bad = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/bad").collect()]
    assert sorted(bad) == [(2, 5.0, None, ["small"]), (3, -1.0, "b", ["positive", "known"]), (3, -1.0, "b", ["positive", "known"])]
    assert sorted(r.name for r in spark.read.parquet(f"{tmp_path}/ok").collect()) == ["a", "c"]
