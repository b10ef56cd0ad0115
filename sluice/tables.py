"""Names and loading of the six raw tables the jobs receive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES = "invoice_lines"
PLAY_MESSAGES = "play_messages"
WEATHER_RESPONSES = "weather_responses"
SHOP_DAILY = "shop_daily"
TAXI_TRIPS = "taxi_trips"
FLOWER_MEASUREMENTS = "flower_measurements"

RAW_TABLES = (INVOICE_LINES, PLAY_MESSAGES, WEATHER_RESPONSES, SHOP_DAILY,
              TAXI_TRIPS, FLOWER_MEASUREMENTS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as Parquet below ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
