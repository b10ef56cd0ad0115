import datetime as dt

from pyspark.sql import functions as F

from sluice.functions.messages import decode_play_messages
from sluice.plans import plays
from sluice.sources.csv import read_inferred_csv, read_typed_csv
from sluice.sources.messages import FILES_PER_BATCH, publish_messages, read_messages
from sluice.streaming import jobs


def test_typed_csv_keeps_unparsable_rows(spark, tmp_path):
    # made-up export lines; C2 is not an integer
    (tmp_path / "a.csv").write_text("InvoiceNo,StockCode,Quantity,InvoiceDate\n"
                                    "536365,85123A,6,12/1/2010 8:26\n"
                                    "C2,POST,-1,12/1/2010 9:5\n")
    df = read_typed_csv(spark, str(tmp_path), "InvoiceNo int, StockCode string, Quantity int, "
                                              "InvoiceDate timestamp", "M/d/yyyy H:m")
    rows = sorted(df.collect(), key=lambda r: r.Quantity)
    assert [r.InvoiceNo for r in rows] == [None, 536365]
    assert rows[0].InvoiceDate == dt.datetime(2010, 12, 1, 9, 5)
    inferred = read_inferred_csv(spark, str(tmp_path))
    assert dict(inferred.dtypes)["Quantity"] == "int"


def test_publish_and_replay_a_topic_folder(spark, small_dir, tmp_path):
    decoded = plays.play_messages_decode(spark, small_dir)
    folder = str(tmp_path / "topic")
    publish_messages(plays.encode_events(decoded), folder)
    replayed = read_messages(spark, folder)
    assert replayed.columns == ["msg_offset", "kafka_partition", "topic", "msg_key", "msg_value",
                                "broker_ts"]
    back = decode_play_messages(replayed)
    cols = ["kafka_partition", "msg_offset", "song_id", "event_seconds", "region", "action"]
    assert back.select(cols).exceptAll(decoded.select(cols)).count() == 0
    assert back.count() == decoded.count()
    assert replayed.filter(F.col("msg_value").isNull()).count() == 0


def test_json_records_in_both_shapes(spark, tmp_path):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    from sluice.sources.json_records import explode_records, read_json_records

    fields = StructType([StructField("t", StringType()), StructField("v", DoubleType())])
    # made-up API documents: records as objects, as parallel arrays, and a broken one
    docs = spark.createDataFrame([
        (1, '{"data": {"rows": [{"t": "a", "v": 1}, {"t": "b", "v": null}]}}'),
        (2, '{"data": {"rows": []}}'),
        (3, '{"data": {"rows": [{"t": "c"'),
    ], "id int, body string")
    got = sorted(tuple(r) for r in explode_records(docs, "body", fields, "data.rows",
                                                   keep=("id",)).collect())
    assert got == [(1, "a", 1.0), (1, "b", None)]
    parallel = spark.createDataFrame([(1, '{"h": {"t": ["a", "b", "c"], "v": [1.5, null]}}'),
                                      (2, '{"h": 5}')], "id int, body string")
    got = sorted(tuple(r) for r in explode_records(parallel, "body", fields, "h", parallel_arrays=True,
                                                   keep=("id",)).collect())
    assert got == [(1, "a", 1.5), (1, "b", None), (1, "c", None)]
    (tmp_path / "one.json").write_text('{"data": {"rows": [{"t": "x", "v": 2.5}]}}\n')
    (tmp_path / "two.json").write_text('{\n "data": {"rows": [{"t": "y", "v": 3}]}\n}\n')
    files = read_json_records(spark, str(tmp_path), fields, "data.rows")
    assert sorted(tuple(r) for r in files.collect()) == [("x", 2.5), ("y", 3.0)]


def test_large_files_can_be_split(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n" + "".join(f"{k},word {k}\n" for k in range(60_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        whole, split = (read_typed_csv(spark, str(tmp_path), "a int, b string", multi_line=m) for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.count() == 60_000 and split.exceptAll(whole).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_messages_are_parsed_once(spark, small_dir):
    """However many fields are read, and whatever they are filtered by."""
    plan = plays.play_events_filter(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_a_batch_of_the_recorded_topic_is_read_by_several_tasks(spark, small_dir, tmp_path):
    tasks = []
    stream = jobs._topic(spark, small_dir)
    stream.writeStream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).foreachBatch(
        lambda batch, batch_id: tasks.append(batch.select(F.input_file_name()).distinct().count())).start().awaitTermination()
    assert tasks == [FILES_PER_BATCH] * 4
