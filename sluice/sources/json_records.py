"""Records out of landed JSON documents.

An API response usually wraps its records at some path, either as an array
of objects (``{"data": [{"t": .., "v": ..}, ...]}``) or as parallel arrays
(``{"hourly": {"t": [..], "v": [..]}}``).  Both shapes become one row per
record.  Parsing is Spark's JSON reader with a declared schema, so only
the named fields are materialised; documents that are not valid JSON as a
whole give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructField, StructType

from sluice.functions.parsing import decimal_text, json_object, worked_out


def _nest(path: Sequence[str], inner: DataType) -> StructType:
    schema: DataType = inner
    for name in reversed(path):
        schema = StructType([StructField(name, schema, True)])
    return schema


def explode_records(documents: DataFrame, json_col: str, fields: StructType, record_path: str,
                    parallel_arrays: bool = False, index_field: str | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """One row per record of the JSON text in ``json_col``.

    ``fields`` lists the record fields and their types.  With
    ``parallel_arrays`` the object at ``record_path`` holds one array per
    field, and record i takes the i-th element of each (NULL where an array is
    shorter); the number of records is the length of ``index_field`` (default:
    the first field).  Otherwise ``record_path`` names an array of objects.
    ``keep`` columns of the document row are carried onto each record.
    """
    path = record_path.split(".")
    if parallel_arrays:
        inner = StructType([StructField(f.name, ArrayType(StringType()), True) for f in fields])
    else:
        inner = ArrayType(fields)
    parsed = documents.select(*keep, worked_out(json_object(json_col, _nest(path, inner))).alias("__doc"))
    node = F.col("__doc")
    for name in path:
        node = node[name]
    parsed = parsed.select(*keep, node.alias("__rec")).filter(F.col("__rec").isNotNull())
    if not parallel_arrays:
        return parsed.select(*keep, F.inline("__rec"))
    index_field = index_field or fields[0].name
    exploded = parsed.filter(F.col("__rec")[index_field].isNotNull()).select(
        *keep, "__rec", F.posexplode(F.col("__rec")[index_field]).alias("__i", "__v"))

    def element(f: StructField) -> Column:
        """The i-th value as its type; read as text first, so one bad value does not blank its array."""
        text = F.col("__v") if f.name == index_field else F.get(F.col("__rec")[f.name], F.col("__i"))
        return (decimal_text(text) if f.dataType == DoubleType() else text.try_cast(f.dataType)).alias(f.name)

    return exploded.select(*keep, *[element(f) for f in fields])


def read_json_records(spark: SparkSession, path: str, fields: StructType, record_path: str,
                      parallel_arrays: bool = False, index_field: str | None = None,
                      multi_line: bool = True) -> DataFrame:
    """Records of landed JSON files (one document per file, or per line without ``multi_line``)."""
    text = spark.read.text(path, wholetext=multi_line)
    return explode_records(text, "value", fields, record_path, parallel_arrays, index_field)
