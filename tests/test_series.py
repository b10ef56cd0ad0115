"""Hourly weather series and sales forecasts."""

import datetime as dt
from collections import defaultdict

import pytest

from sluice.plans import sales, weather

UTC = dt.timezone.utc
FIELDS = ("temperature", "humidity", "wind_speed")


def plain_series(readings):
    """Readings as tuples (station, requested_at, response_id, time, values) to {(station, hour): (values, filled)}."""
    newest = {}
    for station, *rank, values in sorted(readings, key=lambda r: r[1:4]):
        newest[station, rank[2].replace(minute=0)] = values
    out = {}
    for station in {s for s, _ in newest}:
        hours = sorted(h for s, h in newest if s == station)
        for i in range(int((hours[-1] - hours[0]).total_seconds()) // 3600 + 1):
            hour, row, filled = hours[0] + dt.timedelta(hours=i), [], False
            for k in range(3):
                value = newest.get((station, hour), (None,) * 3)[k]
                if value is None:
                    near = [next((d for d in range(1, 6) if newest.get((station, hour + s * d * dt.timedelta(hours=1)), (None,) * 3)[k] is not None), 99)
                            for s in (-1, 1)]
                    if sum(near) <= 6:
                        a, b = (newest[station, hour + s * d * dt.timedelta(hours=1)][k] for s, d in zip((-1, 1), near))
                        value, filled = a + (b - a) * near[0] / sum(near), True
                row.append(value)
            out[station, hour] = (row, filled)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_hourly_series(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    responses = spark.read.parquet(f"{data_dir}/weather_responses.parquet").select("response_id", "requested_at")
    flat = weather.weather_readings_flatten(spark, data_dir).join(responses, "response_id").filter("reading_time IS NOT NULL")
    expected = plain_series([(r.station_code, r.requested_at, r.response_id, r.reading_time, tuple(r[f] for f in FIELDS)) for r in flat.collect()])
    rows = weather.weather_hourly_series(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        values, filled = expected[r.station_code, r.hour_start]
        assert r.filled == filled and [r[f] for f in FIELDS] == [v if v is None else pytest.approx(v) for v in values]


def test_no_window_looks_ahead_for_every_row(spark, small_dir):
    """A frame that runs to the end of its partition costs the square of a station's hours."""
    plan = weather.weather_hourly_series(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_hours_are_put_in_order_once(spark, small_dir):
    """Besides the two steps that choose the newest reading, one sort serves all windows, and only hours with a reading pass it."""
    plan = weather.weather_hourly_series(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [station_code") == 3
    assert plan.index("Generate explode(sequence(") < plan.index("Window [")


SERIES_SCHEMA = ("station_code string, requested_at timestamp, response_id long, reading_time timestamp, "
                 "temperature double, humidity double, wind_speed double")


@pytest.mark.parametrize("longest_gap, expected", [
    (0, [1, None, 3, None, None, 6]), (1, [1, None, 3, None, None, 6]), (2, [1, 2, 3, None, None, 6]), (3, [1, 2, 3, 4, 5, 6])])
def test_gaps_with_and_without_a_reading(spark, longest_gap, expected):
    """A gap is filled alike whether its hours have an empty reading or none; rows without a station or time don't count."""
    at = lambda h: dt.datetime(2026, 1, 1, h)
    rows = [("a", at(20), 1, at(h), v, None, v) for h, v in ((0, 1.0), (1, None), (2, 3.0), (4, None), (5, 6.0))]
    rows += rows[:3] + [(None, at(20), 1, at(1), 9.0, 9.0, 9.0), ("a", at(20), 1, None, 9.0, 9.0, 9.0), ("b", at(20), 1, at(3), None, None, None)]
    found = weather.hourly_series(spark.createDataFrame(rows, SERIES_SCHEMA), longest_gap).orderBy("station_code", "hour_start").collect()
    assert [r.temperature for r in found[:-1]] == [r.wind_speed for r in found[:-1]] == expected
    assert [r.filled for r in found[:-1]] == [v is not None and h in (1, 3, 4) for h, v in enumerate(expected)]
    assert all(r.humidity is None for r in found) and tuple(found[-1]) == ("b", at(3), None, None, None, False)


def test_series_of_no_readings(spark):
    assert weather.hourly_series(spark.createDataFrame([], SERIES_SCHEMA)).collect() == []


def test_later_responses_win_and_long_gaps_stay(spark):
    at = lambda h, m=0: dt.datetime(2026, 1, 1, h, m, tzinfo=UTC).replace(tzinfo=None)
    rows = [("a", at(20), 1, at(0), 1.0, None, 5.0), ("a", at(21), 2, at(0, 30), 2.0, None, None), ("a", at(20), 1, at(6), 8.0, 1.0, 5.0),
            ("a", at(20), 1, at(13), 1.0, 1.0, 5.0)]
    found = weather.hourly_series(spark.createDataFrame(rows, "station_code string, requested_at timestamp, response_id long, "
                                                              "reading_time timestamp, temperature double, humidity double, wind_speed double"))
    temperature = [r.temperature for r in found.orderBy("hour_start").collect()]
    assert temperature == [2, 3, 4, 5, 6, 7, 8] + [None] * 6 + [1]
    assert all(r.wind_speed is None for r in found.collect() if r.hour_start < at(6))


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_forecast_is_about_as_good_as_the_median(spark, folder, request):
    table = spark.read.parquet(f"{request.getfixturevalue(folder)}/shop_daily.parquet")
    rows = sales.shop_sales_forecast(spark, request.getfixturevalue(folder)).collect()
    latest = table.selectExpr("max(sale_date)").first()[0]
    days = defaultdict(list)
    for r in table.collect():
        if r.sales is not None and r.sales == r.sales:
            days[r.shop_id, r.sale_date].append(r.sales)
    days = {k: sum(v) / len(v) for k, v in days.items()}
    first = latest - dt.timedelta(27)
    history = defaultdict(list)
    for (shop, day), v in days.items():
        if day < first:
            history[shop].append(v)
    assert sorted((r.shop_id, r.sale_date) for r in rows) == sorted((s, first + dt.timedelta(k)) for s in history for k in range(28))
    median = {s: (sorted(v)[len(v) // 2] + sorted(v)[(len(v) - 1) // 2]) / 2 for s, v in history.items()}
    known = [r for r in rows if r.actual is not None]
    assert all(r.actual == pytest.approx(days[r.shop_id, r.sale_date]) for r in known) and len(known) == sum(
        k[1] >= first and k[0] in history for k in days)
    assert sum(abs(r.forecast - r.actual) for r in known) <= 1.1 * sum(abs(median[r.shop_id] - r.actual) for r in known)


def test_forecast_ignores_the_days_it_is_judged_on(spark, tmp_path):
    day = lambda k: dt.date(2026, 1, 1) + dt.timedelta(k)
    rows = [(s, day(k), float(100 * s + k % 7)) for s in (1, 2) for k in range(90)] + [(3, day(89), 5.0), (1, day(5), float("nan"))]
    schema = "shop_id long, sale_date date, sales double"
    changed = [(s, d, v if d < day(62) else 9e6) for s, d, v in rows]
    found = [{(r.shop_id, r.sale_date): r.forecast for r in sales.run_sales_forecast(
        spark.createDataFrame(data, schema), f"{tmp_path}/{k}").collect()} for k, data in enumerate((rows, changed))]
    assert found[0] == found[1] and len(found[0]) == 56
    ahead = spark.read.parquet(f"{tmp_path}/0")
    assert ahead.count() == 84 and ahead.selectExpr("min(sale_date)", "max(sale_date)").first()[:] == (day(90), day(117))
