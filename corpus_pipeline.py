"""From raw documents to the shards of a training mix.

Each stage takes ``(spark, docs, data_dir)``.  Its result is written as Parquet
and read again as the documents of the next one, so a lost executor never
sends the pipeline back by more than one stage.  Every stage but the last
returns the columns of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.leaks import find_leaks
from sluice.llm.mixing import mix_sources
from sluice.llm.overlap import first_of_each_group
from sluice.llm.sharding import shard_documents
from sluice.llm.tables import stored
from sluice.llm.toxicity import lexicon_from_labels, score_texts
from sluice.llm.words import word_count
from sluice.tables import read_table

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the lexicon learned from ``labels`` calls toxic."""
    lexicon = lexicon_from_labels(docs, read_table(spark, data_dir, "labels"))
    return score_texts(docs, lexicon, score_column="__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return first_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that hold an item of ``benchmark``."""
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(F.col("row").alias("__row")).distinct()
    return docs.join(stored(found, "leaks"), F.xxhash64("doc_id", "text") == F.col("__row"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    copies = mix_sources(docs, word_count(F.col("text"))).groupBy(F.col("row").alias("__row")).agg(
        F.sum("copies").cast("int").alias("__copies"), F.count("*").alias("__rows"))
    # the copies of rows that are equal in id and text are shared out evenly, rounded up
    times = F.ceil(F.col("__copies") / F.col("__rows")).cast("int")
    joined = docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(copies.where("__copies > 0"), "__row")
    return joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), times))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document of the mix to a shard."""
    return shard_documents(docs, shards=SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
