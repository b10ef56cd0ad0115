"""Data-quality rules on taxi trips (``taxi_trips``).

Six rules, one per kind of check: a value range, complete rows, a unique
key, a column pair, the table's shape and the fare distribution.  The
suite evaluates all value rules in one aggregation and the key rule in
one grouped count; nothing is filtered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import quality as q
from sluice.operators.drift import column_drift
from sluice.operators.profiling import histogram
from sluice.plans.sales import histogram_sql
from sluice.session import new_work_path, use_utc
from sluice.tables import TAXI_TRIPS, read_table

TRIP_COLUMNS = ("trip_id", "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count",
                "trip_distance", "pickup_zone", "payment_type", "fare_amount", "tip_amount",
                "tolls_amount", "total_amount", "store_and_fwd_flag")

PASSENGERS = q.expect_column_values_to_be_between("passenger_count", 1, 6)
COMPLETE_ROWS = q.expect_row_values_to_be_complete()
UNIQUE_TRIP = q.expect_column_values_to_be_unique("trip_id")
TOTAL_AT_LEAST_FARE = q.expect_column_pair_values_a_to_be_greater_than_or_equal_b(
    "total_amount", "fare_amount")
HAS_ROWS = q.expect_table_row_count_to_be_between(1, None)
ORDERED_COLUMNS = q.expect_table_columns_to_match_ordered_list(TRIP_COLUMNS)
# Expected ranges of the fare quartiles (25%, 50%, 75%), inclusive.
FARE_QUARTILES = q.expect_column_quantile_values_to_be_between(
    "fare_amount", (0.25, 0.5, 0.75), ((5, 10), (7, 14), (10, 20)))

ENDS_AFTER_START_TIPS_BY_CARD = q.expect_rows_to_meet_predicate(
    "dropoff_ts >= pickup_ts AND (payment_type = 1 OR tip_amount = 0)")

# Rules of a plausible trip; trips that break one are kept out of reports.
TRIP_RULES = {
    "passenger_count": "passenger_count BETWEEN 1 AND 6",
    "trip_times": "dropoff_ts >= pickup_ts",
    "total_amount": "total_amount >= fare_amount",
}

SUITE = (PASSENGERS, COMPLETE_ROWS, UNIQUE_TRIP, TOTAL_AT_LEAST_FARE, HAS_ROWS, ORDERED_COLUMNS,
         FARE_QUARTILES)

# The week whose trips later ones are compared with, and what is compared.
TRUSTED_WEEK = (dt.date(2026, 1, 1), dt.date(2026, 1, 7))
DRIFT_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TAXI_TRIPS)


def expect_passenger_count_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger counts lie between 1 and 6."""
    return q.validate(trips(spark, data_dir), [PASSENGERS])


def expect_trip_rows_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row has a value in every column."""
    return q.validate(trips(spark, data_dir), [COMPLETE_ROWS])


def expect_trip_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids are present and never repeated."""
    return q.validate(trips(spark, data_dir), [UNIQUE_TRIP])


def expect_total_at_least_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """A trip's total amount is at least its fare."""
    return q.validate(trips(spark, data_dir), [TOTAL_AT_LEAST_FARE])


def expect_trip_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table has rows and exactly the expected ordered columns."""
    return q.validate(trips(spark, data_dir), [HAS_ROWS, ORDERED_COLUMNS])


def expect_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare quartiles lie in their expected ranges."""
    return q.validate(trips(spark, data_dir), [FARE_QUARTILES])


def expect_trip_row_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A trip ends no earlier than it starts, and only card payments carry a tip."""
    return q.validate(trips(spark, data_dir), [ENDS_AFTER_START_TIPS_BY_CARD])


def taxi_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined trips to tables of their own and return the quarantined ones."""
    base = new_work_path(spark, "taxi-trips")
    q.split_by_rules(trips(spark, data_dir), TRIP_RULES, f"{base}/accepted", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def taxi_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six rules in one run: one result row per rule; the table is not changed."""
    return q.validate(trips(spark, data_dir), SUITE)


def taxi_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six rules evaluated for each UTC pickup day, to see when data quality degrades."""
    use_utc(spark)
    return q.validate_by(trips(spark, data_dir), SUITE, {"pickup_date": F.to_date("pickup_ts")})


def taxi_fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 equal-width bins of the fares, from the smallest to the largest."""
    return histogram(trips(spark, data_dir), "fare_amount", 20)


TAXI_FARE_HISTOGRAM_SQL = histogram_sql("SELECT fare_amount FROM taxi_trips", "fare_amount")

EXPECT_PASSENGER_COUNT_BETWEEN_SQL = """
WITH t AS (SELECT count(*) AS n, count(passenger_count) AS checked,
                  CAST(count_if(passenger_count IS NULL) AS BIGINT) AS m,
                  CAST(count_if(passenger_count < 1 OR passenger_count > 6) AS BIGINT) AS u
           FROM taxi_trips)
SELECT 'expect_column_values_to_be_between' AS expectation, 'passenger_count' AS column_name,
       u = 0 AS success, n AS element_count, m AS missing_count, u AS unexpected_count,
       CASE WHEN checked > 0 THEN 100.0 * u / checked END AS unexpected_percent,
       CAST(NULL AS VARCHAR) AS observed_value
FROM t"""

_ANY_MISSING = " OR ".join(
    f"{c} IS NULL" + (f" OR isnan({c})" if c in ("trip_distance", "fare_amount", "tip_amount",
                                               "tolls_amount", "total_amount") else "")
    for c in TRIP_COLUMNS)

EXPECT_TRIP_ROWS_COMPLETE_SQL = f"""
WITH t AS (SELECT count(*) AS n, CAST(count_if({_ANY_MISSING}) AS BIGINT) AS u FROM taxi_trips)
SELECT 'expect_row_values_to_be_complete' AS expectation, CAST(NULL AS VARCHAR) AS column_name,
       u = 0 AS success, n AS element_count, CAST(NULL AS BIGINT) AS missing_count,
       u AS unexpected_count, CASE WHEN n > 0 THEN 100.0 * u / n END AS unexpected_percent,
       CAST(NULL AS VARCHAR) AS observed_value
FROM t"""

EXPECT_TRIP_ID_UNIQUE_SQL = """
WITH k AS (SELECT trip_id, count(*) AS n FROM taxi_trips GROUP BY trip_id),
t AS (SELECT coalesce(sum(n), 0) AS rows_, coalesce(sum(n) FILTER (WHERE trip_id IS NULL), 0) AS m,
             coalesce(sum(n) FILTER (WHERE trip_id IS NOT NULL AND n > 1), 0) AS u FROM k)
SELECT 'expect_column_values_to_be_unique' AS expectation, 'trip_id' AS column_name,
       u = 0 AND m = 0 AS success, CAST(rows_ AS BIGINT) AS element_count,
       CAST(m AS BIGINT) AS missing_count, CAST(u AS BIGINT) AS unexpected_count,
       CASE WHEN rows_ - m > 0 THEN 100.0 * u / (rows_ - m) END AS unexpected_percent,
       CAST(NULL AS VARCHAR) AS observed_value
FROM t"""

EXPECT_TOTAL_AT_LEAST_FARE_SQL = """
WITH t AS (SELECT count(*) AS n,
                  CAST(count_if(total_amount IS NULL OR isnan(total_amount) OR fare_amount IS NULL
                           OR isnan(fare_amount)) AS BIGINT) AS m,
                  CAST(count_if(total_amount < fare_amount) AS BIGINT) AS u FROM taxi_trips)
SELECT 'expect_column_pair_values_a_to_be_greater_than_or_equal_b' AS expectation,
       'total_amount,fare_amount' AS column_name, u = 0 AS success, n AS element_count,
       m AS missing_count, u AS unexpected_count,
       CASE WHEN n - m > 0 THEN 100.0 * u / (n - m) END AS unexpected_percent,
       CAST(NULL AS VARCHAR) AS observed_value
FROM t"""

_ACTUAL_COLUMNS = ("(SELECT string_agg(column_name, ',' ORDER BY ordinal_position) "
                   "FROM information_schema.columns WHERE table_name = 'taxi_trips')")

EXPECT_TRIP_TABLE_SHAPE_SQL = f"""
SELECT 'expect_table_row_count_to_be_between' AS expectation, CAST(NULL AS VARCHAR) AS column_name,
       count(*) >= 1 AS success, count(*) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
       CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
       CAST(count(*) AS VARCHAR) AS observed_value
FROM taxi_trips
UNION ALL
SELECT 'expect_table_columns_to_match_ordered_list', NULL,
       {_ACTUAL_COLUMNS} = '{",".join(TRIP_COLUMNS)}', count(*), NULL, NULL, NULL, {_ACTUAL_COLUMNS}
FROM taxi_trips"""


EXPECT_TRIP_ROW_PREDICATE_SQL = """
WITH t AS (SELECT dropoff_ts >= pickup_ts AND (payment_type = 1 OR tip_amount = 0) AS holds FROM taxi_trips),
c AS (SELECT count(*) AS n, count(holds) AS checked, CAST(count_if(NOT holds) AS BIGINT) AS u FROM t)
SELECT 'expect_rows_to_meet_predicate' AS expectation, CAST(NULL AS VARCHAR) AS column_name, u = 0 AS success,
       n AS element_count, n - checked AS missing_count, u AS unexpected_count,
       CASE WHEN checked > 0 THEN 100.0 * u / checked END AS unexpected_percent, CAST(NULL AS VARCHAR) AS observed_value
FROM c"""

TAXI_TRIPS_QUARANTINE_SQL = """
SELECT * FROM (SELECT *, list_filter([
    CASE WHEN passenger_count < 1 OR passenger_count > 6 THEN 'passenger_count' END,
    CASE WHEN dropoff_ts < pickup_ts THEN 'trip_times' END,
    CASE WHEN total_amount < fare_amount AND NOT isnan(fare_amount) AND NOT isnan(total_amount) THEN 'total_amount' END
  ], lambda r: r IS NOT NULL) AS failed_rules FROM taxi_trips)
WHERE len(failed_rules) > 0"""


def taxi_trips_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's trips have moved away from those of a trusted week, column by column."""
    use_utc(spark)
    day = F.to_date("pickup_ts")
    return (column_drift(trips(spark, data_dir), day, day.between(*map(F.lit, TRUSTED_WEEK)), DRIFT_COLUMNS)
            .withColumnRenamed("period", "pickup_date"))


TAXI_TRIPS_DRIFT_SQL = f"""
WITH t AS (SELECT CAST(pickup_ts AT TIME ZONE 'UTC' AS DATE) AS d, unnest([{", ".join(f"'{c}'" for c in DRIFT_COLUMNS)}]) AS c,
                  unnest([{", ".join(f"CAST({c} AS DOUBLE)" for c in DRIFT_COLUMNS)}]) AS v FROM taxi_trips),
p AS (SELECT CASE WHEN d NOT BETWEEN '{TRUSTED_WEEK[0]}' AND '{TRUSTED_WEEK[1]}' THEN d END AS d, c, CASE WHEN NOT isnan(v) THEN v END AS x
      FROM t),
k AS (SELECT d, c, count(x) AS value_count, count(*) - count(x) AS missing_count FROM p GROUP BY 1, 2),
n AS (SELECT d, c, x, count(*) AS n FROM p WHERE x IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT k.d, k.c, v.x, k.value_count, coalesce(n.n, 0) AS n FROM k JOIN (SELECT DISTINCT c, x FROM n) v USING (c)
      LEFT JOIN n ON n.c = k.c AND n.x = v.x AND n.d IS NOT DISTINCT FROM k.d WHERE value_count > 0),
s AS (SELECT d, c, x, value_count, sum(n) OVER (PARTITION BY d, c ORDER BY x) / value_count AS share FROM g),
f AS (SELECT s.d, s.c, max(abs(s.share - b.share)) AS distance, any_value(b.value_count) AS m
      FROM s JOIN s b ON b.c = s.c AND b.x = s.x AND b.d IS NULL WHERE s.d IS NOT NULL GROUP BY 1, 2)
SELECT k.d AS pickup_date, k.c AS column_name, value_count, missing_count, distance,
       distance > 1.95 * sqrt(1 / value_count + 1 / m) AS drifted
FROM k LEFT JOIN f ON f.d = k.d AND f.c = k.c WHERE k.d IS NOT NULL"""
