"""CSV ingestion and output.

Typed reads declare their schema up front, which avoids the extra pass that
schema inference costs and keeps parsing permissive: a field that does not
parse as its column type becomes NULL and its row is kept.  Reads accept a
file or a folder of files (gzip files are read whole, one task each, so
large inputs should land as many files).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What an empty text is read as until it can be told from NULL.
EMPTY = "\u0001"
ROWS_PER_FILE = 1_000_000


def read_typed_csv(spark: SparkSession, path: str, schema: str, timestamp_format: str | None = None,
                   null_value: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header and a DDL schema, e.g. ``"a int, b string"``.

    Text keeps its line breaks, and an empty text (written ``""``) stays apart
    from NULL (nothing between the commas).  A file is read by one task, so
    ``write_csv`` bounds the rows of each.  Without ``multi_line``, text must not
    hold line breaks, and large files are split among tasks.
    """
    reader = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
              .option("multiLine", str(multi_line).lower()).option("emptyValue", EMPTY))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = reader.csv(path, schema=schema)
    return df.select(*[F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) if kind == "string" else F.col(c)
                       for c, kind in df.dtypes])


def read_inferred_csv(spark: SparkSession, path: str, null_value: str | None = None,
                      sampling_ratio: float = 1.0) -> DataFrame:
    """Read CSV with a header, inferring column types (one extra pass over the data)."""
    reader = (spark.read.option("header", "true").option("inferSchema", "true")
              .option("samplingRatio", str(sampling_ratio)))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_positional_csv(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read CSV as text: skip the header and name the fields by position.

    Every column is a string; an empty field is the empty string, so callers
    decide how blanks are parsed (see ``blank_to_null_double``).
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("nullValue", "\u0000").option("emptyValue", "").csv(path))
    return raw.toDF(*names)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite",
              timestamp_format: str | None = None) -> None:
    """Write UTF-8 CSV with a header; NULL is written as an empty field.

    Leading and trailing spaces are kept, and fields holding the delimiter or
    a quote are quoted, so text reads back unchanged.
    """
    writer = (df.write.mode(mode).option("header", "true").option("encoding", "UTF-8")
              .option("nullValue", "").option("emptyValue", '""')
              .option("maxRecordsPerFile", ROWS_PER_FILE)
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if timestamp_format:
        writer = writer.option("timestampFormat", timestamp_format)
    writer.csv(path)


def inferred_types(df: DataFrame) -> DataFrame:
    """The column name, position and SQL type of each column of ``df``."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_position int, column_name string, data_type string")
