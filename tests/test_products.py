"""Products, returns, recommendations, monthly deliveries, drift and sales alerts on values."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sluice.operators.drift import column_drift
from sluice.operators.quantiles import grouped_medians
from sluice.plans import sales
from sluice.sources.deliveries import DeliveredTable


def test_medians_of_groups(spark):
    groups = {"even": [1.0, 1.0, 2.0, 9.0], "odd": [5.0, 5.0, 1.0], "one": [3.0], "none": [float("nan"), None],
              "same": [4.0] * 6, "pair": [2.0, 4.0]}
    df = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g string, x double")
    assert {r.g: r.median for r in grouped_medians(df, ["g"], "x").collect()} == {
        "even": 1.5, "odd": 5.0, "one": 3.0, "same": 4.0, "pair": 3.0}


def test_a_delivery_counts_as_a_whole_or_not_at_all(spark, tmp_path):
    schema = "no string, month string, item int"
    table = DeliveredTable(spark, str(tmp_path), "no", F.col("month"))

    def rows():
        return sorted(tuple(r) for r in table.read(schema).collect())

    def deliver(*lines):
        table.apply(spark.createDataFrame(list(lines), schema))

    assert rows() == []
    deliver(("a", "01", 1), ("a", "01", 1), ("b", "01", 2))
    untouched = deliver(("c", "02", 3)) or table.parts()["02"]
    correction = [("a", "03", 7), ("d", "03", 8)]
    deliver(*correction)
    expected = [("a", "03", 7), ("b", "01", 2), ("c", "02", 3), ("d", "03", 8)]
    assert rows() == expected
    assert table.parts()["02"] == untouched  # no line of it was replaced
    deliver(*correction)
    assert rows() == expected

    # a delivery that ended before its list of parts was complete leaves no trace, and can come again
    newest = max((tmp_path / "lists").iterdir(), key=lambda f: int(f.name))
    broken = tmp_path / "lists" / str(int(newest.name) + 1)
    broken.mkdir()
    assert rows() == expected
    deliver(("b", "04", 5))
    assert rows() == [("a", "03", 7), ("b", "04", 5), ("c", "02", 3), ("d", "03", 8)]
    assert "01" not in table.parts()


def test_a_delivery_is_read_once(spark, tmp_path):
    schema = "no string, month string, item int"
    table, read = DeliveredTable(spark, str(tmp_path), "no", F.col("month")), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    for lines in ([("a", "01", 1), ("b", "01", 2)], [("a", "02", 3), ("c", "01", 4)]):
        table.apply(spark.createDataFrame(spark.sparkContext.parallelize(lines, 2).map(counted), schema))
    assert read.value == 4
    assert sorted(tuple(r) for r in table.read(schema).collect()) == [("a", "02", 3), ("b", "01", 2), ("c", "01", 4)]


def test_deliveries_without_key_part_or_rows(spark, tmp_path):
    """Lines without a key replace each other, and an empty delivery changes nothing."""
    schema = "no string, month string, item int"
    table = DeliveredTable(spark, str(tmp_path), "no", F.col("month"))
    steps = [([], []),
             ([(None, "01", 1), (None, None, 2), ("a", None, 3), ("a", None, 3)], [1, 2, 3, 3]),
             ([], [1, 2, 3, 3]),
             ([(None, "02", 4), (None, "02", 4)], [3, 3, 4, 4]),
             ([("a", "02", 5)], [4, 4, 5])]
    for lines, expected in steps:
        table.apply(spark.createDataFrame(lines, schema))
        assert sorted(r.item for r in table.read(schema).collect()) == expected
    assert list(table.parts()) == ["02"]


def test_drift_over_many_ranges(spark):
    """With values spread over several tasks, distances equal those counted directly."""
    rng = random.Random(3)
    days = {0: [rng.gauss(0, 1) for _ in range(300)], 1: [round(rng.gauss(0.5, 1), 1) for _ in range(200)], 3: [99.0], 4: [None]}
    days[2] = days[0] * 2
    df = spark.createDataFrame([(d, x) for d, xs in days.items() for x in xs], "day int, x double")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = column_drift(df, F.col("day"), F.col("day") == 0, ["x"]).collect()
    finally:
        spark.conf.unset(setting)

    def share(values, x):
        return sum(v <= x for v in values) / len(values)

    got = {r.period: r for r in found}
    for day in (1, 2, 3):
        expected = max(abs(share(days[day], x) - share(days[0], x)) for x in days[0] + days[day])
        assert got[day].distance == pytest.approx(expected, abs=1e-12)
    assert got[2].distance == 0 and not got[2].drifted and got[1].drifted
    assert (got[4].value_count, got[4].missing_count, got[4].distance, got[4].drifted) == (0, 1, None, None)


def test_alerts_need_two_weeks_to_compare(spark):
    start = dt.date(2026, 1, 1)
    rows = [(1, start + dt.timedelta(k), 100.0 + k % 3) for k in range(14)] + [(1, start + dt.timedelta(14), 500.0)]
    rows += [(2, start + dt.timedelta(k), 100.0 + k % 3) for k in range(13)] + [(2, start + dt.timedelta(13), 500.0)]
    found = sales.unusual_days(spark.createDataFrame(rows, "shop_id bigint, sale_date date, sales double")).collect()
    assert [tuple(r) for r in found] == [(1, start + dt.timedelta(14), 500.0, 101.0, 1.0)]
