"""Shape and missing-value reports across the six raw tables.

Each table contributes one aggregation (a row count, or one ``count_if``
per column), so a report reads every table once and moves only a single
row per table to the final union.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.profiling import missing_counts, table_shape
from sluice.tables import RAW_TABLES, read_table


def table_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, and name and type of every column, for each table."""
    parts = [table_shape(read_table(spark, data_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) in every column of every table."""
    parts = [missing_counts(read_table(spark, data_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


# Columns of each raw table in order, with their SQL type as Spark reads them.
RAW_COLUMNS = {
    "invoice_lines": [("invoice_no", "string"), ("stock_code", "string"),
                      ("description", "string"), ("quantity", "int"),
                      ("invoice_date", "timestamp"), ("unit_price", "double"),
                      ("customer_id", "int"), ("country", "string")],
    "play_messages": [("msg_offset", "bigint"), ("kafka_partition", "int"), ("topic", "string"),
                      ("msg_key", "binary"), ("msg_value", "binary"), ("broker_ts", "timestamp")],
    "weather_responses": [("response_id", "bigint"), ("station_code", "string"),
                          ("requested_at", "timestamp"), ("http_status", "int"),
                          ("body", "string")],
    "shop_daily": [("shop_id", "bigint"), ("sale_date", "date"), ("sales", "double")],
    "taxi_trips": [("trip_id", "bigint"), ("vendor_id", "int"), ("pickup_ts", "timestamp"),
                   ("dropoff_ts", "timestamp"), ("passenger_count", "bigint"),
                   ("trip_distance", "double"), ("pickup_zone", "int"), ("payment_type", "int"),
                   ("fare_amount", "double"), ("tip_amount", "double"),
                   ("tolls_amount", "double"), ("total_amount", "double"),
                   ("store_and_fwd_flag", "string")],
    "flower_measurements": [("flower_id", "bigint"), ("sepal_length_cm", "double"),
                            ("sepal_width_cm", "double"), ("petal_length_cm", "double"),
                            ("petal_width_cm", "double"), ("species", "string")],
}


def _missing_sql(table: str, columns: list[tuple[str, str]]) -> str:
    def cond(c, ty):
        return f"{c} IS NULL OR isnan({c})" if ty in ("double", "float") else f"{c} IS NULL"
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(count_if({cond(c, ty)}) AS BIGINT) AS missing FROM {table}" for c, ty in columns)


def _shape_sql(table: str, columns: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, CAST({i + 1} AS INTEGER) AS column_position, "
        f"'{c}' AS column_name, '{ty}' AS data_type, count(*) AS row_count, "
        f"CAST({len(columns)} AS INTEGER) AS column_count FROM {table}"
        for i, (c, ty) in enumerate(columns))


MISSING_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(_missing_sql(t, c) for t, c in RAW_COLUMNS.items())

TABLE_SHAPE_REPORT_SQL = "\nUNION ALL\n".join(_shape_sql(t, c) for t, c in RAW_COLUMNS.items())
