"""Daily shop sales profiling (``shop_daily``).

Audit missing values, drop incomplete rows, add a z-score of sales, then
describe both columns and bin the sales into a 20-bin histogram.  The
whole-table mean and deviation enter the z-score as scalar subqueries; the
histogram exchanges only its per-bin counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.parsing import nan_to_null
from sluice.operators.cleaning import drop_missing
from sluice.operators.profiling import describe_numeric, describe_sql, histogram, missing_counts
from sluice.operators.scaling import zscore
from sluice.session import new_work_path
from sluice.sources.csv import write_csv
from sluice.tables import SHOP_DAILY, read_table

HISTOGRAM_BINS = 20
FORECAST_DAYS = 28
COMPARISON_DAYS = 28
LEAST_COMPARISONS = 14
ALERT_SPREADS = 8


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHOP_DAILY)


def shop_sales_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with shop, date and sales all present (NaN sales count as missing)."""
    return drop_missing(daily_sales(spark, data_dir))


_COMPLETE_SQL = ("SELECT * FROM shop_daily WHERE shop_id IS NOT NULL AND sale_date IS NOT NULL "
                 "AND sales IS NOT NULL AND NOT isnan(sales)")
SHOP_SALES_DROP_MISSING_SQL = _COMPLETE_SQL


def shop_sales_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows plus ``sales_normalized``: (sales - mean) / sample deviation."""
    return zscore(shop_sales_drop_missing(spark, data_dir), "sales")


_ZSCORE_SQL = f"""
SELECT shop_id, sale_date, sales,
       CASE WHEN stddev_samp(sales) OVER () <> 0
            THEN (sales - avg(sales) OVER ()) / stddev_samp(sales) OVER () END AS sales_normalized
FROM ({_COMPLETE_SQL})"""
SHOP_SALES_ZSCORE_SQL = _ZSCORE_SQL.strip()


def shop_sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 equal-width bins of the complete sales values, empty bins kept."""
    return histogram(shop_sales_drop_missing(spark, data_dir), "sales", HISTOGRAM_BINS)


def histogram_sql(values_sql: str, column: str, bins: int = 20) -> str:
    """SQL (DuckDB dialect) stating what :func:`histogram` returns."""
    return f"""
WITH v AS (SELECT CAST({column} AS DOUBLE) AS x FROM ({values_sql})
           WHERE {column} IS NOT NULL AND NOT isnan({column})),
b0 AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN lo IS NULL THEN 0.0 WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN hi IS NULL THEN 1.0 WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
s AS (SELECT lo, hi, (hi - lo) / {float(bins)} AS step FROM b),
k0 AS (SELECT x, lo, hi, step,
              least(CAST(trunc((x - lo) / (hi - lo) * {float(bins)}) AS INTEGER), {bins - 1}) AS k
       FROM v, s),
k1 AS (SELECT x, lo, hi, step,
              CASE WHEN x < k * step + lo THEN k - 1 ELSE k END AS k FROM k0),
k2 AS (SELECT CASE WHEN k <> {bins - 1} AND x >= (CASE WHEN k + 1 >= {bins} THEN hi
                                                    ELSE (k + 1) * step + lo END)
                   THEN k + 1 ELSE k END AS bin FROM k1),
c AS (SELECT bin, count(*) AS n FROM k2 GROUP BY bin),
g AS (SELECT CAST(generate_series AS INTEGER) AS bin FROM generate_series(0, {bins - 1}))
SELECT g.bin, g.bin * s.step + s.lo AS lower,
       CASE WHEN g.bin + 1 >= {bins} THEN s.hi ELSE (g.bin + 1) * s.step + s.lo END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS frequency
FROM g CROSS JOIN s LEFT JOIN c ON g.bin = c.bin"""


SHOP_SALES_HISTOGRAM_SQL = histogram_sql(_COMPLETE_SQL, "sales")


def run_sales_profile(spark: SparkSession, sales: DataFrame, report_path: str,
                      histogram_path: str, audit_path: str | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """Audit, clean, normalise, describe and bin daily sales.

    Returns ``(missing_counts, statistics)``: the missing values per column
    before cleaning, and the eight-row description of ``sales`` and
    ``sales_normalized`` after it.  The audit is written to ``audit_path``
    (when given) and the statistics to ``report_path``, both as UTF-8 CSV
    with a header; the 20-bin histogram of kept sales goes to
    ``histogram_path`` as a Parquet table (bin, lower, upper, frequency).
    """
    audit = missing_counts(sales)
    if audit_path:
        write_csv(audit.coalesce(1), audit_path)
    kept = drop_missing(sales)
    normalised = zscore(kept, "sales")
    statistics = describe_numeric(normalised, ["sales", "sales_normalized"])
    write_csv(statistics.coalesce(1), report_path)
    histogram(kept, "sales", HISTOGRAM_BINS).coalesce(1).write.mode("overwrite").parquet(histogram_path)
    return audit, statistics


def sales_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics report of daily shop sales (after writing it and the histogram)."""
    base = new_work_path(spark, "sales-profile")
    _, statistics = run_sales_profile(spark, daily_sales(spark, data_dir),
                                      f"{base}/summary_csv", f"{base}/sales_histogram",
                                      f"{base}/missing_values_csv")
    return statistics


SALES_PROFILE_REPORT_SQL = describe_sql(f"({_ZSCORE_SQL})", ["sales", "sales_normalized"])


def shop_days(sales: DataFrame) -> DataFrame:
    """One row per shop and day: the mean of the day's known sales, NULL if there are none."""
    return sales.groupBy("shop_id", "sale_date").agg(F.avg(nan_to_null("sales")).alias("sales"))


def forecast_sales(history: DataFrame, first_day: dt.date, days: int = FORECAST_DAYS) -> DataFrame:
    """Sales of each shop on the ``days`` days from ``first_day``, from its days before that.

    A shop's usual day is the median of its sales, which outliers do not move.
    How a weekday differs from it is learned from all shops together, as one
    shop's weekdays are too few to tell from chance.
    """
    known = history.filter((F.col("sale_date") < F.lit(first_day)) & F.col("sales").isNotNull())
    usual = known.groupBy("shop_id").agg(F.median("sales").alias("usual"))
    weekday = F.weekday("sale_date").alias("weekday")
    ratio = F.percentile_approx(F.col("sales") / F.col("usual"), 0.5, 10_000)
    levels = known.join(usual, "shop_id").filter("usual > 0").groupBy(weekday).agg(ratio.alias("level"))
    ahead = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days - 1)))
    return (usual.select("shop_id", "usual", F.explode(ahead).alias("sale_date")).withColumn("weekday", F.weekday("sale_date"))
            .join(F.broadcast(levels), "weekday", "left")
            .select("shop_id", "sale_date", (F.col("usual") * F.coalesce("level", F.lit(1.0))).alias("forecast")))


def run_sales_forecast(sales: DataFrame, forecast_path: str, days: int = FORECAST_DAYS) -> DataFrame:
    """Write forecasts for the ``days`` days after the latest one, and return those for the latest ones beside actual sales."""
    history = shop_days(sales)
    latest = sales.agg(F.max("sale_date")).first()[0] or dt.date(1970, 1, 1)
    forecast_sales(history, latest + dt.timedelta(1), days).write.mode("overwrite").parquet(forecast_path)
    tried = forecast_sales(history, latest - dt.timedelta(days - 1), days)
    return tried.join(history.withColumnRenamed("sales", "actual"), ["shop_id", "sale_date"], "left").select(
        "shop_id", "sale_date", "actual", "forecast")


def shop_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the latest four weeks from the days before them, beside the actual sales."""
    return run_sales_forecast(daily_sales(spark, data_dir), new_work_path(spark, "sales-forecast"))


def median_of(values: Column) -> Column:
    """Median of an array of numbers, the mean of the middle two for an even number."""
    n = F.size(values)
    middle = F.slice(F.sort_array(values), F.floor((n + 1) / 2).cast("int"), 2 - n % 2)
    return F.aggregate(middle, F.lit(0.0), lambda total, x: total + x) / (2 - n % 2)


def unusual_days(days: DataFrame, spreads: float = ALERT_SPREADS) -> DataFrame:
    """Days whose sales differ from the median of the four weeks before by more than ``spreads`` median deviations.

    ``days`` has one row per shop and day.  Medians are hardly moved by single
    unusual days, so these needn't be taken out of the comparison.
    """
    weeks_before = Window.partitionBy("shop_id").orderBy(F.unix_date("sale_date")).rangeBetween(-COMPARISON_DAYS, -1)
    # as an element of an array, the median is worked out once and not again for each day compared with it
    judged = F.transform(F.array(median_of(F.col("before"))), lambda usual: F.struct(
        usual.alias("usual_sales"), median_of(F.transform("before", lambda x: F.abs(x - usual))).alias("spread")))
    return (days.filter(F.col("sales").isNotNull()).withColumn("before", F.collect_list("sales").over(weeks_before))
            .filter(F.size("before") >= LEAST_COMPARISONS).select("shop_id", "sale_date", "sales", F.inline(judged))
            .filter(F.abs(F.col("sales") - F.col("usual_sales")) > spreads * F.col("spread")))


def shop_sales_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a shop sold far more or less than in its own previous four weeks."""
    return unusual_days(shop_days(daily_sales(spark, data_dir)))


SHOP_SALES_ALERTS_SQL = """
WITH d AS (SELECT shop_id, sale_date, avg(sales) AS sales FROM shop_daily WHERE NOT isnan(sales) GROUP BY 1, 2),
c AS (SELECT a.*, b.sales AS before, median(b.sales) OVER (PARTITION BY a.shop_id, a.sale_date) AS usual_sales
      FROM d a JOIN d b ON a.shop_id = b.shop_id AND a.sale_date - b.sale_date BETWEEN 1 AND 28)
SELECT shop_id, sale_date, sales, usual_sales, median(abs(before - usual_sales)) AS spread
FROM c GROUP BY 1, 2, 3, 4 HAVING count(*) >= 14 AND abs(sales - usual_sales) > 8 * spread"""
