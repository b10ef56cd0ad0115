import pytest

from sluice.plans import weather
from sluice.sources.weather import flatten_weather_responses
from tests.support import assert_matches_sql

WITH_SQL = ["weather_readings_flatten", "weather_range_clean", "weather_station_summary",
            "weather_readings_csv_roundtrip", "weather_etl", "weather_daily_extremes",
            "weather_response_failures"]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("which", ["mid", "odd"])
def test_matches_sql(spark, mid_dir, odd_dir, name, which):
    data_dir = mid_dir if which == "mid" else odd_dir
    df = getattr(weather, name)(spark, data_dir)
    assert_matches_sql(df, data_dir, getattr(weather, name.upper() + "_SQL"), rel=1e-9)


def test_flatten_edge_cases(spark):
    # made-up responses: a short array, a JSON null, a failed fetch and a cut-off body
    body = ('{"hourly": {"time": ["2026-01-01T00:00", "2026-01-01T01:00"], '
            '"temperature": [1.5, null], "humidity": [50], "wind_speed": [4, 5, 6]}}')
    rows = [(1, "WS1", 200, body), (2, "WS1", 500, body), (3, "WS2", 200, body[:40]),
            (4, "WS2", 200, '{"error": true}')]
    df = spark.createDataFrame(rows, "response_id long, station_code string, http_status int, "
                                     "body string")
    got = sorted(tuple(r) for r in flatten_weather_responses(df).collect())
    assert [(g[0], g[3], g[4], g[5]) for g in got] == [(1, 1.5, 50.0, 4.0), (1, None, None, 5.0)]


def test_summary_skips_missing_per_column(spark):
    df = spark.createDataFrame([(None, 1.0, 3.0), (0.0, None, 4.0), (10.0, 2.0, None)],
                               "temperature double, humidity double, wind_speed double")
    row = weather.summarize(df).first()
    assert row.total_records == 3 and row.avg_temp == 5.0 and row.avg_humidity == 1.5
    empty = df.filter("temperature > 100")
    assert weather.summarize(empty).count() == 0


def test_range_rules_inclusive(spark):
    df = spark.createDataFrame([(t, 50.0, 10.0) for t in (-0.25, 0.0, 60.0, 60.25, None)],
                               "temperature double, humidity double, wind_speed double")
    got = sorted(r.temperature for r in weather.clean_readings(df).collect())
    assert got == [0.0, 60.0]


def test_csv_reload_rejects_non_numbers(spark, tmp_path):
    # made-up readings file with a text value where a number belongs
    path = tmp_path / "readings"
    path.mkdir()
    (path / "part-0.csv").write_text("time,temperature,humidity,wind_speed\n"
                                     "2026-01-01T00:00:00.000000Z,1.5,,4\n"
                                     "2026-01-01T01:00:00.000000Z,abc,50,4\n")
    with pytest.raises(Exception):
        weather.load_readings_csv(spark, str(path)).collect()
    ok = tmp_path / "ok"
    ok.mkdir()
    (ok / "part-0.csv").write_text("time,temperature,humidity,wind_speed\n"
                                   "2026-01-01T00:00:00.000000Z,1.5,,0\n")
    row = weather.load_readings_csv(spark, str(ok)).first()
    assert (row.temperature, row.humidity, row.wind_speed) == (1.5, None, 0.0)



def test_non_numbers_fail_without_ansi(spark):
    from sluice.functions.parsing import blank_to_null_double

    # made-up CSV fields: a number, a blank and text
    df = spark.createDataFrame([("1.5",), ("",), ("abc",)], "t string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        good = df.filter("t != 'abc'").select(blank_to_null_double("t"))
        assert sorted(r[0] is None for r in good.collect()) == [False, True]
        with pytest.raises(Exception, match="not a number: abc"):
            df.select(blank_to_null_double("t")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_one_bad_value_leaves_the_others(spark):
    # a made-up response with text in place of a number
    body = '{"hourly": {"time": ["2026-01-01T00:00", "2026-01-01T01:00"], "temperature": [1.5, "n/a"]}}'
    df = spark.createDataFrame([(1, "WS1", 200, body)], "response_id long, station_code string, http_status int, body string")
    assert [r.temperature for r in flatten_weather_responses(df).orderBy("reading_time").collect()] == [1.5, None]
