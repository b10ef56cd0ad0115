"""Decoding of awkward messages, the landed event table, rising songs and stream health."""

import os

import pytest

from sluice.functions.messages import decode_play_messages
from sluice.plans.plays import PLAY_MESSAGES_DECODE_SQL
from sluice.sources.json_records import explode_records
from sluice.sources.messages import read_message_stream, record_topic
from sluice.sources.weather import HOURLY_FIELDS
from sluice.streaming import jobs
from sluice.streaming.health import health_sql, latest_health, start_health_feed
from sluice.streaming.landing import daily_gains_sql, events_sql, start_landing
from tests.support import assert_matches_sql, duck, rows_equal

# made-up messages: text, then song, seconds, region and action
MESSAGES = [
    ('{"song_id": 1.50, "timestamp": 12.5, "region":" eu","action":"play"}\n', ("1.50", 12.5, " eu", "play")),
    ('{"song_id": 1e5, "timestamp": "12.5", "region":5,"action":null} ', ("1e5", None, None, None)),
    ('{"song_id":1,"song_id":2,"timestamp":3}', ("2", 3.0, None, None)),
    ('{"song_id":1} {"x":1}', (None,) * 4), ('{"song_id":1}}', (None,) * 4), ('{"song_id":1}]', (None,) * 4),
    ('{"song_id":1},{"song_id":2}', (None,) * 4), ("{'song_id':1}", (None,) * 4), ("null", (None,) * 4), ("", (None,) * 4),
    ('{"song_id":{"a":1},"timestamp":true,"region":[1],"action":"a\\"b"}', (None, None, None, 'a"b')),
]


def test_awkward_messages(spark):
    rows = [(k, 0, text.encode()) for k, (text, _) in enumerate(MESSAGES)]
    df = decode_play_messages(spark.createDataFrame(rows, "msg_offset long, kafka_partition int, msg_value binary"))
    got = {r.msg_offset: (r.song_id, r.event_seconds, r.region, r.action) for r in df.collect()}
    assert got == {k: fields for k, (_, fields) in enumerate(MESSAGES)}


@pytest.mark.parametrize("body, readings", [
    ('{"hourly":{"time":["2026-01-01T00:00"],"temperature":[1.5]}}\n', 1),
    ('{"hourly":{"time":["2026-01-01T00:00"]}} and more', 0), ("{'hourly':{'time':['2026-01-01T00:00']}}", 0),
    ('{"hourly":{"time":["2026-01-01T00:00"]}', 0)])
def test_only_valid_weather_bodies_count(spark, body, readings):
    found = explode_records(spark.createDataFrame([(body,)], "body string"), "body", HOURLY_FIELDS, "hourly", parallel_arrays=True)
    assert found.count() == readings


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_landing_health_and_rising_songs(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(jobs.play_events_landing(spark, data_dir), data_dir, events_sql(PLAY_MESSAGES_DECODE_SQL))
    assert_matches_sql(jobs.play_stream_health(spark, data_dir), data_dir, health_sql(PLAY_MESSAGES_DECODE_SQL), rel=1e-7)
    assert_matches_sql(jobs.rising_songs_daily(spark, data_dir).select("region", "play_date", "rn", "gain"), data_dir,
                       daily_gains_sql(PLAY_MESSAGES_DECODE_SQL))


def test_stopped_runs_and_repeated_deliveries_change_nothing(spark, small_dir, tmp_path):
    """The topic arrives in two halves and a third time as a whole; each run goes on where the last one ended."""
    messages = spark.read.parquet(f"{small_dir}/play_messages.parquet")
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    middle = messages.selectExpr("percentile_approx(unix_micros(broker_ts), 0.5)").first()[0]
    parts = [messages.where(f"unix_micros(broker_ts) {sign} {middle}") for sign in ("<=", ">")]
    for k, part in enumerate([*parts, messages]):
        record_topic(part, f"{topic}/{k}", least_slices=2)
        stream = read_message_stream(spark, f"{topic}/*", max_files_per_trigger=1)
        for query in start_landing(stream, out):
            query.awaitTermination()
        if k < 2:
            start_health_feed(stream, f"{out}/feed", f"{out}/feed-checkpoint").awaitTermination()
    for found, sql in ((spark.read.parquet(f"{out}/events"), events_sql(PLAY_MESSAGES_DECODE_SQL)),
                       (latest_health(spark.read.parquet(f"{out}/feed")), health_sql(PLAY_MESSAGES_DECODE_SQL))):
        assert_matches_sql(found, small_dir, sql, rel=1e-7)
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    _, expected = duck(small_dir, f"SELECT kafka_partition, msg_offset, msg_value FROM ({PLAY_MESSAGES_DECODE_SQL}) "
                                  "JOIN play_messages USING (kafka_partition, msg_offset) WHERE event_time IS NULL")
    assert rows_equal([tuple(r) for r in bad], expected * 2)[0]


def test_slices_are_dated_in_order_of_arrival(spark, small_dir, tmp_path):
    path = record_topic(spark.read.parquet(f"{small_dir}/play_messages.parquet"), str(tmp_path / "topic"), least_slices=5)
    files = sorted((f for f in os.listdir(path) if f.endswith(".parquet")), key=lambda f: os.path.getmtime(f"{path}/{f}"))
    times = [spark.read.parquet(f"{path}/{f}").selectExpr("min(broker_ts)", "max(broker_ts)").first() for f in files]
    assert len(files) == 5 and all(a[1] <= b[0] for a, b in zip(times, times[1:]))
