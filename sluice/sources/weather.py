"""Landed weather API responses to hourly readings.

Each stored response holds a 10-day hourly fetch for one station as JSON:
``hourly`` carries parallel arrays ``time``, ``temperature``, ``humidity``
and ``wind_speed``.  Only successful responses (HTTP 200) whose body parses
are used.  Parsing is done by Spark's JSON reader inside the scan stage;
each response expands to one row per hour with ``posexplode``, so the work
is spread by response and no response is ever combined with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sluice.sources.json_records import explode_records

READING_FIELDS = ("temperature", "humidity", "wind_speed")

# The hourly record: the hour stamp and one reading per sensor.
HOURLY_FIELDS = StructType(
    [StructField("time", StringType(), True)]
    + [StructField(n, DoubleType(), True) for n in READING_FIELDS])

# Hour stamps in the responses, read as UTC.
HOUR_FORMAT = "yyyy-MM-dd'T'HH:mm"


def flatten_weather_responses(responses: DataFrame, keep: tuple[str, ...] = ("response_id", "station_code")) -> DataFrame:
    """One row per hourly observation.

    Output: the ``keep`` columns, reading_time, temperature, humidity,
    wind_speed.  A JSON null, or an array shorter than ``time``, gives NULL.
    A response stored twice yields its readings twice; nothing is range
    checked here.
    """
    ok = responses.filter(F.col("http_status") == 200)
    records = explode_records(ok, "body", HOURLY_FIELDS, "hourly", parallel_arrays=True,
                              index_field="time", keep=keep)
    return records.select(
        *keep,
        F.try_to_timestamp("time", F.lit(HOUR_FORMAT)).alias("reading_time"),
        *READING_FIELDS)
