import pytest
from pyspark.sql import functions as F

from sluice.functions.messages import decode_play_messages
from sluice.plans import plays
from tests.support import assert_matches_sql, duck

CASES = ["play_messages_decode", "play_events_filter", "play_region_song_totals",
         "song_play_counts_all", "top_songs_per_window"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["mid", "odd"])
def test_matches_sql(spark, mid_dir, odd_dir, name, which):
    data_dir = mid_dir if which == "mid" else odd_dir
    df = getattr(plays, name)(spark, data_dir)
    assert_matches_sql(df, data_dir, getattr(plays, name.upper() + "_SQL"), rel=1e-12)


def test_decode_edge_cases(spark):
    # made-up message payloads, including malformed ones
    payloads = [b'{"song_id": 7301, "timestamp": 1700000000.25, "region": " EU", "action": "Play"}',
                b'{"song_id": "42", "timestamp": "1700000000", "region": null, "action": "play"}',
                b'oops', b'{"song_id": 1, "timestamp"', b'[1, 2]',
                b'{"action":"play","song_id":5,"timestamp":1,"region":"US","device":"d-1"}']
    df = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)],
                               "kafka_partition int, msg_offset long, msg_value binary")
    got = {r.msg_offset: r for r in decode_play_messages(df).collect()}
    assert (got[0].song_id, got[0].region, got[0].action) == ("7301", " EU", "Play")
    assert got[0].event_time.isoformat() == "2023-11-14T22:13:20.250000"
    assert (got[1].song_id, got[1].event_seconds, got[1].action) == ("42", None, "play")
    assert got[1].event_time is None
    for i in (2, 3, 4):
        assert (got[i].song_id, got[i].event_seconds, got[i].region, got[i].action) == (None,) * 4
    assert got[5].song_id == "5" and got[5].event_seconds == 1.0


def test_publish_round_trip(spark, mid_dir):
    published = plays.play_events_publish(spark, mid_dir)
    decoded = plays.play_messages_decode(spark, mid_dir)
    back = decode_play_messages(published)
    assert published.columns == ["msg_offset", "kafka_partition", "msg_value"]
    cols = ["song_id", "event_seconds", "region", "action"]
    diff = decoded.select("kafka_partition", "msg_offset", *cols).exceptAll(
        back.select("kafka_partition", "msg_offset", *cols))
    assert published.count() == decoded.count() and diff.count() == 0
    keys = published.select(F.array_sort(F.json_object_keys(F.col("msg_value").cast("string")))
                            .alias("k")).distinct().collect()
    assert [r.k for r in keys] == [["action", "region", "song_id", "timestamp"]]
    raw = published.select(F.col("msg_value").cast("string").alias("v")).filter(
        F.col("v").contains('"region":null')).count()
    assert raw > 0


def test_counts_reconcile_with_totals(spark, odd_dir):
    windowed = plays.song_play_counts_all(spark, odd_dir).groupBy("region", "song_id").agg(
        F.sum("count").alias("n"))
    totals = plays.play_events_filter(spark, odd_dir).filter("event_time is not null").groupBy(
        "region", "song_id").count()
    cond = (windowed.region.eqNullSafe(totals.region)
            & windowed.song_id.eqNullSafe(totals.song_id))
    joined = windowed.join(totals, cond, "full")
    assert joined.filter(~F.col("n").eqNullSafe(F.col("count"))).count() == 0
    _, n = duck(odd_dir, "SELECT count(*) FROM play_messages")
    assert plays.play_messages_decode(spark, odd_dir).count() == n[0][0]


def test_ties_keep_the_lowest_song_keys(spark):
    import datetime as dt

    start, end = dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 2, 0, 5)
    # made-up counts: four songs tied in one window
    rows = [(start, end, "US", s, 2) for s in ("404", "101", "303", "202")]
    counts = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, region string, "
                                         "song_id string, count bigint")
    got = [(r.song_id, r.rn) for r in plays.rank_top_songs(counts).orderBy("rn").collect()]
    assert got == [("101", 1), ("202", 2), ("303", 3)]


def test_out_of_range_event_time_is_missing(spark):
    # made-up payloads with absurd timestamps
    payloads = [b'{"song_id": 1, "timestamp": 1e300, "region": "US", "action": "play"}',
                b'{"song_id": 2, "timestamp": -1e300, "region": "US", "action": "play"}']
    df = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)],
                               "kafka_partition int, msg_offset long, msg_value binary")
    got = decode_play_messages(df).collect()
    assert [r.event_time for r in got] == [None, None]
    assert [r.event_seconds for r in got] == [1e300, -1e300]


def test_fields_of_the_wrong_type_are_missing(spark):
    # made-up messages with wrong types and broken JSON
    sent = ['{"song_id": 5, "timestamp": 1.5, "region": 7, "action": "play"}',
            '{"song_id": {"a": 1}, "timestamp": "NaN", "region": "EU", "action": null}',
            "{'song_id': 5}", '{"song_id": 5} more', '[1]', None]
    df = spark.createDataFrame([(0, i, m.encode() if m else None) for i, m in enumerate(sent)],
                               "kafka_partition int, msg_offset int, msg_value binary")
    got = [tuple(r)[2:6] for r in decode_play_messages(df).orderBy("msg_offset").collect()]
    assert got == [("5", 1.5, None, "play"), (None, None, "EU", None)] + [(None,) * 4] * 4


def test_texts_that_look_like_other_json_values(spark):
    """A text is kept as it is, and a value of another type is not taken for a text; all messages are made up for the test."""
    cases = [
        ('{"song_id": "1.50", "region": "5", "action": "true"}', ("1.50", "5", "true")),
        ('{"song_id": 1.50, "region": 5, "action": true}', ("1.50", None, None)),
        ('{"song_id": true, "region": [1], "action": {"a": 1}}', (None, None, None)),
        ('{"song_id": "true", "region": "[1]", "action": "{}"}', ("true", "[1]", "{}")),
        ('{"song_id": "4:33", "region": "North", "action": "-"}', ("4:33", "North", "-")),
        ('{"song_id": 7, "region": "", "action": null}', ("7", "", None)),
    ]
    sent = spark.createDataFrame([(0, k, bytearray(text.encode())) for k, (text, _) in enumerate(cases)],
                                 "kafka_partition int, msg_offset long, msg_value binary")
    found = decode_play_messages(sent).orderBy("msg_offset").select("song_id", "region", "action").collect()
    assert [tuple(r) for r in found] == [fields for _, fields in cases]
