"""Weather ETL over landed API responses (``weather_responses``).

Flatten each successful response into hourly readings, save them as CSV,
read that CSV back as text (blank = missing), keep readings inside the
valid ranges and summarise them.  The summary is a single aggregation;
the per-station summary groups on a key with a bounded number of stations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.parsing import blank_to_null_double
from sluice.operators.cleaning import clean_ranges
from sluice.operators.profiling import describe_numeric, describe_sql
from sluice.session import new_work_path, saved, use_utc
from sluice.sources.csv import read_positional_csv, write_csv
from sluice.sources.weather import READING_FIELDS, flatten_weather_responses
from sluice.tables import WEATHER_RESPONSES, read_table

# Valid ranges of the readings, inclusive: degrees Celsius, percent, m/s.
VALID_RANGES = {
    "temperature": (0.0, 60.0),
    "humidity": (0.0, 80.0),
    "wind_speed": (3.0, 150.0),
}

CSV_COLUMNS = ("time", "temperature", "humidity", "wind_speed")
# Time stamps in the readings CSV: ISO 8601 with microseconds and offset.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return flatten_weather_responses(read_table(spark, data_dir, WEATHER_RESPONSES))


def weather_readings_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hourly observation of every successful, parsable response."""
    return readings(spark, data_dir)


_FLATTEN_SQL = """
WITH ok AS (
  SELECT response_id, station_code, try_cast(body AS JSON) AS j
  FROM weather_responses WHERE http_status = 200),
h AS (
  SELECT response_id, station_code, j -> '$.hourly' AS hourly FROM ok
  WHERE j IS NOT NULL AND json_type(j, '$.hourly') = 'OBJECT'
    AND json_type(j, '$.hourly.time') = 'ARRAY'),
t AS (
  SELECT response_id, station_code, hourly,
         unnest(generate_series(0, CAST(json_array_length(hourly, '$.time') AS BIGINT) - 1)) AS i
  FROM h)
SELECT response_id, station_code,
       strptime(json_extract_string(hourly, '$.time[' || i || ']'), '%Y-%m-%dT%H:%M')
         AT TIME ZONE 'UTC' AS reading_time,
       TRY_CAST(json_extract_string(hourly, '$.temperature[' || i || ']') AS DOUBLE) AS temperature,
       TRY_CAST(json_extract_string(hourly, '$.humidity[' || i || ']') AS DOUBLE) AS humidity,
       TRY_CAST(json_extract_string(hourly, '$.wind_speed[' || i || ']') AS DOUBLE) AS wind_speed
FROM t"""

WEATHER_READINGS_FLATTEN_SQL = _FLATTEN_SQL.strip()


def clean_readings(df: DataFrame) -> DataFrame:
    """Readings whose temperature, humidity and wind speed lie in the valid ranges."""
    return clean_ranges(df, VALID_RANGES)


def weather_range_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings inside all valid ranges; a missing value fails its rule."""
    return clean_readings(readings(spark, data_dir))


WEATHER_RANGE_CLEAN_SQL = f"""
SELECT * FROM ({WEATHER_READINGS_FLATTEN_SQL})
WHERE temperature BETWEEN 0 AND 60 AND humidity BETWEEN 0 AND 80
  AND wind_speed BETWEEN 3 AND 150"""


def summary_columns() -> list:
    return [F.count(F.lit(1)).alias("total_records"),
            F.avg("temperature").alias("avg_temp"),
            F.max("temperature").cast("double").alias("max_temp"),
            F.min("temperature").cast("double").alias("min_temp"),
            F.avg("humidity").alias("avg_humidity"),
            F.avg("wind_speed").alias("avg_wind_speed")]


def summarize(df: DataFrame) -> DataFrame:
    """One summary row of the readings, or no row when there are none."""
    return df.agg(*summary_columns()).filter(F.col("total_records") > 0)


def weather_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary of cleaned readings for each station."""
    return weather_range_clean(spark, data_dir).groupBy("station_code").agg(*summary_columns())


_SUMMARY_SQL = """count(*) AS total_records, avg(temperature) AS avg_temp,
       max(temperature) AS max_temp, min(temperature) AS min_temp,
       avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed"""

WEATHER_STATION_SUMMARY_SQL = f"""
SELECT station_code, {_SUMMARY_SQL}
FROM ({WEATHER_RANGE_CLEAN_SQL}) GROUP BY station_code"""


def weather_readings_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of the readings, before cleaning."""
    # written once, so that the passes that look for quartiles do not parse the responses again
    return describe_numeric(saved(readings(spark, data_dir), "readings"), ["temperature", "humidity", "wind_speed"])


WEATHER_READINGS_DESCRIBE_SQL = describe_sql(f"({WEATHER_READINGS_FLATTEN_SQL})",
                                             ["temperature", "humidity", "wind_speed"])


def save_readings_csv(df: DataFrame, path: str) -> None:
    """Write readings as UTF-8 CSV with header time, temperature, humidity, wind_speed."""
    out = df.select(F.col("reading_time").alias("time"), "temperature", "humidity", "wind_speed")
    write_csv(out, path, timestamp_format=CSV_TIME_FORMAT)


def load_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a readings CSV back as text by position and parse it.

    The header is skipped and fields are named by position; an empty field
    is NULL and any other text must be a decimal number.
    """
    text = read_positional_csv(spark, path, CSV_COLUMNS)
    return text.select(
        F.to_timestamp(F.nullif(F.col("time"), F.lit("")), CSV_TIME_FORMAT).alias("time"),
        *[blank_to_null_double(c).alias(c) for c in CSV_COLUMNS[1:]])


def weather_readings_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings written as CSV and read back by position (blanks as missing)."""
    path = new_work_path(spark, "weather-readings-csv")
    save_readings_csv(readings(spark, data_dir), path)
    return load_readings_csv(spark, path)


WEATHER_READINGS_CSV_ROUNDTRIP_SQL = f"""
SELECT reading_time AS time, temperature, humidity, wind_speed
FROM ({WEATHER_READINGS_FLATTEN_SQL})"""


def run_weather_etl(spark: SparkSession, responses: DataFrame, readings_path: str,
                    cleaned_path: str) -> DataFrame:
    """Ingest, save, reload, clean, save and summarise.

    Writes all readings to ``readings_path`` and the cleaned readings to
    ``cleaned_path`` (CSV with a header) and returns the one-row summary of
    the cleaned readings, or no row when none is kept.
    """
    save_readings_csv(flatten_weather_responses(responses), readings_path)
    reloaded = load_readings_csv(spark, readings_path)
    cleaned = clean_ranges(reloaded, VALID_RANGES)
    write_csv(cleaned, cleaned_path, timestamp_format=CSV_TIME_FORMAT)
    return summarize(load_readings_csv(spark, cleaned_path))


def weather_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather ETL over the stored responses; one summary row."""
    use_utc(spark)
    base = new_work_path(spark, "weather-etl")
    return run_weather_etl(spark, read_table(spark, data_dir, WEATHER_RESPONSES),
                           f"{base}/readings", f"{base}/cleaned")


WEATHER_ETL_SQL = f"""
SELECT {_SUMMARY_SQL} FROM ({WEATHER_RANGE_CLEAN_SQL}) HAVING count(*) > 0"""


def weather_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and mean temperature per station and UTC day, over cleaned readings."""
    return (weather_range_clean(spark, data_dir)
            .groupBy("station_code", F.to_date("reading_time").alias("reading_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("temperature").alias("min_temp"),
                 F.max("temperature").alias("max_temp"),
                 F.avg("temperature").alias("avg_temp")))


WEATHER_DAILY_EXTREMES_SQL = f"""
SELECT station_code, CAST(reading_time AT TIME ZONE 'UTC' AS DATE) AS reading_date,
       count(*) AS readings, min(temperature) AS min_temp, max(temperature) AS max_temp,
       avg(temperature) AS avg_temp
FROM ({WEATHER_RANGE_CLEAN_SQL}) GROUP BY ALL"""


def weather_response_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion health per station: stored, failed, cut-off, usable and repeated responses.

    failed: HTTP status other than 200; cut_off: status 200 but a body without
    a parsable ``hourly.time`` array; usable: the rest; repeated: successful
    responses whose body was already stored for the station (copies beyond the
    first, found by a SHA-256 of the body).
    """
    responses = read_table(spark, data_dir, WEATHER_RESPONSES)
    ok = F.col("http_status") == 200
    parsed = F.from_json("body", "hourly struct<time: array<string>>")["hourly"]["time"]
    usable = ok & parsed.isNotNull()
    return (responses.select("station_code", ok.alias("ok"), usable.alias("usable"),
                             F.when(ok, F.sha2("body", 256)).alias("digest"))
            .groupBy("station_code")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(~F.col("ok")).alias("failed"),
                 F.count_if(F.col("ok") & ~F.col("usable")).alias("cut_off"),
                 F.count_if(F.col("usable")).alias("usable"),
                 (F.count_if(F.col("ok")) - F.count_distinct("digest")).alias("repeated")))


WEATHER_RESPONSE_FAILURES_SQL = """
SELECT station_code, count(*) AS responses,
       CAST(count_if(http_status <> 200) AS BIGINT) AS failed,
       CAST(count_if(http_status = 200 AND NOT coalesce(json_valid(body)
            AND json_type(body::JSON, '$.hourly') = 'OBJECT'
            AND json_type(body::JSON, '$.hourly.time') = 'ARRAY', false)) AS BIGINT) AS cut_off,
       CAST(count_if(http_status = 200 AND coalesce(json_valid(body)
            AND json_type(body::JSON, '$.hourly') = 'OBJECT'
            AND json_type(body::JSON, '$.hourly.time') = 'ARRAY', false)) AS BIGINT) AS usable,
       CAST(count_if(http_status = 200) - count(DISTINCT CASE WHEN http_status = 200
            THEN sha256(body) END) AS BIGINT) AS repeated
FROM weather_responses GROUP BY station_code"""


def hourly_series(found: DataFrame, longest_gap: int = 6) -> DataFrame:
    """One row per station and hour from its first to its last reading, with short gaps filled.

    ``found`` has station_code, requested_at, response_id, reading_time and the
    readings.  Of several readings in an hour, the one from the latest response
    counts.  A missing value lies on the straight line between the nearest hours
    that have it, if these are at most ``longest_gap`` hours apart; ``filled``
    tells whether any value of the row does.
    """
    newest = F.max(F.struct("requested_at", "response_id", "reading_time", *READING_FIELDS)).alias("r")
    hours = (found.filter("station_code IS NOT NULL AND reading_time IS NOT NULL")
             .groupBy("station_code", F.date_trunc("hour", "reading_time").alias("hour")).agg(newest))
    in_order = Window.partitionBy("station_code").orderBy("hour")
    # the next hour first: columns that only the frames below need are then made after the shuffle
    hours = hours.select("station_code", "hour", *[F.col(f"r.{c}").alias(c) for c in READING_FIELDS],
                         F.lead("hour").over(in_order).alias("next_hour"))
    # Spark extends a frame from the first row on row by row, but reads one that looks ahead anew for every row, so that one
    # has only as many rows as a gap that is filled
    before, after = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(1, max(1, longest_gap))

    def neighbours(c: str) -> list[Column]:
        """The latest value of ``c`` up to this hour and the next one after it, each with its hour."""
        known_at = F.when(F.col(c).isNotNull(), F.col("hour"))
        return [F.last(c, ignorenulls=True).over(before).alias(f"{c}_before"),
                F.last(known_at, ignorenulls=True).over(before).alias(f"{c}_before_at"),
                F.first(c, ignorenulls=True).over(after).alias(f"{c}_after"),
                F.first(known_at, ignorenulls=True).over(after).alias(f"{c}_after_at")]

    hours = hours.select("*", *[column for c in READING_FIELDS for column in neighbours(c)])
    # hours without a reading are added last, so that no task has to sort or keep them
    until = F.coalesce(F.col("next_hour") - F.expr("INTERVAL 1 HOUR"), F.col("hour"))
    every = hours.select("*", F.explode(F.sequence("hour", until, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    has_reading = F.col("hour") == F.col("hour_start")
    every = every.withColumns({c: F.when(has_reading, F.col(c)) for c in READING_FIELDS})

    def between(c: str) -> Column:
        t, a, b = (F.unix_seconds(at) for at in ("hour_start", f"{c}_before_at", f"{c}_after_at"))
        line = F.col(f"{c}_before") + (F.col(f"{c}_after") - F.col(f"{c}_before")) * (t - a) / (b - a)
        return F.when(F.col(c).isNull() & (b - a <= longest_gap * 3600), line).alias(f"{c}_line")

    lines = every.select("*", *[between(c) for c in READING_FIELDS])
    filled = F.greatest(*[F.col(f"{c}_line").isNotNull() for c in READING_FIELDS])
    return lines.select("station_code", "hour_start", *[F.coalesce(c, f"{c}_line").alias(c) for c in READING_FIELDS],
                        filled.alias("filled"))


def weather_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """An hourly series per station out of repeated and failed fetches, gaps of up to 6 hours filled."""
    use_utc(spark)
    responses = read_table(spark, data_dir, WEATHER_RESPONSES)
    return hourly_series(flatten_weather_responses(responses, keep=("station_code", "requested_at", "response_id")))
