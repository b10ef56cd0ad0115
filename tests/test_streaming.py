import datetime as dt
import json
import os
import shutil
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.functions.messages import decode_play_messages
from sluice.plans import plays
from sluice.sources.messages import MESSAGE_SCHEMA
from sluice.streaming.counts import event_time_counts, play_stream
from sluice.streaming.feeds import batch_top_n, latest_counts, start_update_feed, write_batch
from sluice.streaming import jobs
from sluice.streaming.leaderboard import TrendingLeaderboard


def land_slices(spark, messages, folder, slices):
    """Write messages as ``slices`` files in arrival order, one file per slice."""
    arrival = Window.orderBy("broker_ts", "kafka_partition", "msg_offset")
    ordered = messages.withColumn("slice", F.ntile(slices).over(arrival))
    for i in range(1, slices + 1):
        (ordered.filter(F.col("slice") == i).drop("slice").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part-{i:03d}"))
        time.sleep(0.05)


def stream_of(spark, folder):
    return play_stream(spark, folder, max_files_per_trigger=1,
                       options={"recursiveFileLookup": "true"})


def make_messages(spark, events, start=0):
    # made-up play events: (song_id, event seconds, region, action, arrival seconds)
    rows = [(start + i, 0, "song_plays", None,
             json.dumps({"song_id": s, "timestamp": t, "region": r, "action": a}).encode(),
             dt.datetime.fromtimestamp(arr, dt.timezone.utc).replace(tzinfo=None))
            for i, (s, t, r, a, arr) in enumerate(events)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.fixture(scope="module")
def replay(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("replay"))
    messages = spark.read.parquet(f"{small_dir}/play_messages.parquet")
    land_slices(spark, messages, folder, 6)
    return folder, messages


def _board_counts(df):
    return sorted((r.window_start, r.region or "", r.rn, r["count"]) for r in df.collect())


def test_leaderboard_equals_batch_answer_after_restart(spark, replay, tmp_path):
    folder, messages = replay
    expected = plays.rank_top_songs(plays.window_counts(
        plays.plays_only(decode_play_messages(messages))))
    # two runs over the same checkpoint: first the early files, then all of them
    early = str(tmp_path / "early")
    os.makedirs(early)
    for name in sorted(os.listdir(folder))[:3]:
        shutil.copytree(f"{folder}/{name}", f"{early}/{name}")
        time.sleep(0.05)
    board = TrendingLeaderboard(str(tmp_path / "board"))
    board.start(stream_of(spark, early), str(tmp_path / "ckpt")).awaitTermination()
    partial = board.table(spark).count()
    for name in sorted(os.listdir(folder))[3:]:
        shutil.copytree(f"{folder}/{name}", f"{early}/{name}")
        time.sleep(0.05)
    board.start(stream_of(spark, early), str(tmp_path / "ckpt")).awaitTermination()
    assert 0 < partial
    assert _board_counts(board.table(spark)) == _board_counts(expected)


def test_leaderboard_batches_are_idempotent(spark, tmp_path):
    # made-up running totals of one window, delivered twice as by a retried batch
    rows = [(dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 2, 0, 5), "US", song, n)
            for song, n in (("a", 4), ("b", 3), ("c", 2), ("d", 1))]
    changed = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, "
                                          "region string, song_id string, count bigint")
    board = TrendingLeaderboard(str(tmp_path / "b"))
    board.merge(changed, 0)
    board.merge(changed, 0)
    got = sorted((r.song_id, r["count"], r.rn) for r in board.table(spark).collect())
    assert got == [("a", 4, 1), ("b", 3, 2), ("c", 2, 3)]
    # a later total for a song outside the top three lets it climb in
    board.merge(changed.filter("song_id = 'd'").withColumn("count", F.lit(5).cast("long")), 1)
    got = sorted((r.song_id, r["count"], r.rn) for r in board.table(spark).collect())
    assert got == [("a", 4, 2), ("b", 3, 3), ("d", 5, 1)]


def test_changed_counts_rank_differs_from_true_standing(spark, tmp_path):
    t0 = 1_700_000_100.0
    first = [("a", t0, "US", "play", t0)] * 4 + [("b", t0, "US", "play", t0)] * 3 \
        + [("c", t0, "US", "play", t0)] * 2
    second = [("d", t0 + 1, "US", "play", t0 + 1)]
    folder = tmp_path / "topic"
    make_messages(spark, first).coalesce(1).write.parquet(str(folder / "p1"))
    time.sleep(0.05)
    make_messages(spark, second, start=100).coalesce(1).write.parquet(str(folder / "p2"))
    per_batch = str(tmp_path / "ranked")

    def rank(batch, batch_id):
        write_batch(batch_top_n(batch), per_batch, batch_id)

    start_update_feed(event_time_counts(stream_of(spark, str(folder))), rank,
                      str(tmp_path / "ckpt")).awaitTermination()
    ranked = spark.read.parquet(per_batch)
    last = ranked.agg(F.max("batch_id")).first()[0]
    assert [r.song_id for r in ranked.filter(F.col("batch_id") == last).collect()] == ["d"]
    board = TrendingLeaderboard(str(tmp_path / "board"))
    board.start(stream_of(spark, str(folder)), str(tmp_path / "ckpt2")).awaitTermination()
    assert [r.song_id for r in board.table(spark).orderBy("rn").collect()] == ["a", "b", "c"]


def assert_within_lateness_bounds(spark, counts, messages):
    """Each count lies between its on-time events and all its events."""
    every = plays.window_counts(plays.plays_only(decode_play_messages(messages)))
    keys = ["window_start", "region", "song_id"]
    cond = [counts[k].eqNullSafe(every[k]) for k in keys]
    joined = counts.alias("c").join(every.alias("e"), cond[0] & cond[1] & cond[2], "right")
    assert joined.filter(F.col("c.count") > F.col("e.count")).count() == 0
    # on time: not older than the largest event time of all earlier arrivals minus 10 minutes
    decoded = plays.plays_only(decode_play_messages(
        messages, keep=("kafka_partition", "msg_offset", "broker_ts"))).filter("event_time is not null")
    arrival = Window.orderBy("broker_ts", "kafka_partition", "msg_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    on_time = decoded.withColumn("seen", F.max("event_time").over(arrival)).filter(
        F.col("seen").isNull() | (F.col("event_time") >= F.col("seen") - F.expr("INTERVAL 10 MINUTES")))
    lower = plays.window_counts(on_time)
    cond = [counts[k].eqNullSafe(lower[k]) for k in keys]
    below = lower.alias("l").join(counts.alias("c"), cond[0] & cond[1] & cond[2], "left")
    assert below.filter(F.col("c.count").isNull() | (F.col("c.count") < F.col("l.count"))).count() == 0


def test_event_time_counts_respect_lateness_bounds(spark, replay, tmp_path):
    folder, messages = replay
    feed = str(tmp_path / "feed")
    start_update_feed(event_time_counts(stream_of(spark, folder)),
                      lambda b, i: write_batch(b, feed, i), str(tmp_path / "ckpt")).awaitTermination()
    assert_within_lateness_bounds(spark, latest_counts(spark.read.parquet(feed)), messages)


def test_late_event_beyond_allowance_is_dropped(spark, tmp_path):
    t0 = 1_700_000_000.0
    first = [("a", t0, "US", "play", t0), ("a", t0 + 3600, "US", "play", t0 + 3600)]
    late = [("a", t0 + 5, "US", "play", t0 + 3700)]
    folder = tmp_path / "topic"
    make_messages(spark, first).coalesce(1).write.parquet(str(folder / "p1"))
    time.sleep(0.05)
    # a third file moves the watermark on before the late event arrives
    make_messages(spark, [("b", t0 + 3650, "US", "play", t0 + 3650)], 10).coalesce(1).write.parquet(
        str(folder / "p2"))
    time.sleep(0.05)
    make_messages(spark, late, 20).coalesce(1).write.parquet(str(folder / "p3"))
    feed = str(tmp_path / "feed")
    start_update_feed(event_time_counts(stream_of(spark, str(folder))),
                      lambda b, i: write_batch(b, feed, i), str(tmp_path / "ckpt")).awaitTermination()
    counts = {(r.window_start.timestamp(), r.song_id): r["count"]
              for r in latest_counts(spark.read.parquet(feed)).collect()}
    assert counts[(t0 - t0 % 300, "a")] == 1


def test_empty_batches_are_skipped(spark, tmp_path):
    calls = []
    folder = tmp_path / "topic"
    make_messages(spark, [("a", 1.0, "US", "skip", 1.0)]).coalesce(1).write.parquet(str(folder / "p"))
    start_update_feed(event_time_counts(stream_of(spark, str(folder))),
                      lambda b, i: calls.append(i), str(tmp_path / "ckpt")).awaitTermination()
    assert calls == []


def test_arrival_counts_sum_to_region_song_totals(spark, replay, tmp_path):
    from sluice.streaming.counts import processing_time_counts

    folder, messages = replay
    feed = str(tmp_path / "feed")
    start_update_feed(processing_time_counts(stream_of(spark, folder)),
                      lambda b, i: write_batch(b, feed, i), str(tmp_path / "ckpt")).awaitTermination()
    summed = (latest_counts(spark.read.parquet(feed)).groupBy("region", "song_id")
              .agg(F.sum("count").alias("n")))
    totals = (plays.plays_only(decode_play_messages(messages)).groupBy("region", "song_id")
              .agg(F.count(F.lit(1)).alias("plays")))
    cond = summed.region.eqNullSafe(totals.region) & summed.song_id.eqNullSafe(totals.song_id)
    joined = summed.join(totals, cond, "full")
    assert joined.filter(~F.col("n").eqNullSafe(F.col("plays"))).count() == 0


def test_event_time_counts_restart_without_double_counting(spark, replay, tmp_path):
    # A restart may run one extra batch without data, which moves the watermark on
    # earlier than an uninterrupted run would; the counts still obey the bounds.
    folder, messages = replay
    names = sorted(os.listdir(folder))
    growing = tmp_path / "growing"
    growing.mkdir()
    feed, ckpt = str(tmp_path / "feed"), str(tmp_path / "ckpt")
    for part in (names[:2], names[2:]):
        for name in part:
            # copies get increasing modification times, which fix the arrival order
            shutil.copytree(f"{folder}/{name}", str(growing / name))
            time.sleep(0.05)
        start_update_feed(event_time_counts(stream_of(spark, str(growing))),
                          lambda b, i: write_batch(b, feed, i), ckpt).awaitTermination()
    assert_within_lateness_bounds(spark, latest_counts(spark.read.parquet(feed)), messages)


def test_stream_source_reads_a_table_folder(spark, small_dir, tmp_path):
    data = tmp_path / "data"
    spark.read.parquet(f"{small_dir}/play_messages.parquet").repartition(3).write.parquet(
        str(data / "play_messages.parquet"))
    from_folder = jobs.song_play_counts_event_time(spark, str(data))
    from_file = jobs.song_play_counts_event_time(spark, small_dir)
    assert sorted(map(tuple, from_folder.collect()), key=repr) == \
        sorted(map(tuple, from_file.collect()), key=repr)


def test_leaderboard_survives_a_batch_that_died_while_writing(spark, tmp_path):
    board = TrendingLeaderboard(str(tmp_path))
    start = dt.datetime(2026, 3, 2)
    totals = lambda *rows: spark.createDataFrame(
        [(start, start, "EU", s, n) for s, n in rows],
        "window_start timestamp, window_end timestamp, region string, song_id string, count long")
    board.merge(totals(("a", 3), ("b", 2)), 0)
    # what a batch leaves behind that dies after writing some of its rows
    board.table(spark).limit(1).write.parquet(f"{board.board_path}/batch_id=1")
    board.merge(totals(("c", 5)), 1)
    got = [(r.rn, r.song_id, r["count"]) for r in board.table(spark).orderBy("rn").collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 2)]


def test_a_batch_reads_a_bounded_number_of_folders(spark, tmp_path):
    """45 batches in a row; totals grow, so the last one of each song counts."""
    board = TrendingLeaderboard(str(tmp_path))
    start = dt.datetime(2026, 3, 2)
    for batch in range(45):
        rows = [(start, start + dt.timedelta(minutes=5), "EU", f"s{batch % 6}", batch + 1)]
        board.merge(spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, region string, song_id string, count long"), batch)
        assert len(board.folders(spark, batch)) <= 21
    assert [(r.song_id, r["count"], r.rn) for r in board.table(spark).orderBy("rn").collect()] == [("s2", 45, 1), ("s1", 44, 2), ("s0", 43, 3)]


def test_state_has_no_more_partitions_than_the_cores_need(spark, tmp_path):
    folder = str(tmp_path / "topic")
    make_messages(spark, [("a", 60.0, "EU", "play", 61.0), ("b", 70.0, "EU", "play", 71.0)]).write.parquet(folder)
    enough = 2 * spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(enough + 5))
    try:
        feed = start_update_feed(event_time_counts(play_stream(spark, folder)),
                                 lambda batch, batch_id: write_batch(batch, str(tmp_path / "feed"), batch_id), str(tmp_path / "ckpt"))
        feed.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(enough + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([name for name in os.listdir(tmp_path / "ckpt" / "state" / "0") if name.isdigit()]) == enough
    assert latest_counts(spark.read.parquet(str(tmp_path / "feed"))).count() == 2
