"""Retail invoice analytics over ``invoice_lines``.

The raw table holds one row per invoice line.  The typed view used by the
classic invoice reports (``InvoiceNo`` etc.) reads the invoice number as a
32-bit integer, so cancellations (``C...``) and adjustments (``A...``) get a
NULL number and stay in the data.

Scale notes: every aggregate is a hash aggregate with a map-side partial
step, so the hot stock code and the dominant country are pre-combined in
each task before the shuffle.  Distinct counts per group shuffle on
(group, value) first, which spreads a hot group over all tasks.  Top-k
queries plan as per-task top-k followed by a tiny final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import plain_int32
from sluice.operators.profiling import approx_quartiles, describe_numeric, describe_sql
from sluice.operators.ranking import top_n, top_n_per_group
from sluice.session import new_work_path, use_utc
from sluice.sources.csv import inferred_types, read_inferred_csv, read_typed_csv, write_csv
from sluice.sources.deliveries import DeliveredTable
from sluice.tables import INVOICE_LINES, read_table

# The classic eight-column invoice schema of the retail exports.
INVOICE_SCHEMA = ("InvoiceNo int, StockCode string, Description string, Quantity int, "
                  "InvoiceDate timestamp, UnitPrice float, CustomerId int, Country string")
# Time pattern of InvoiceDate in the exports.
INVOICE_TIME_FORMAT = "M/d/yyyy H:m"
# Rows that one task compares when repeated rows are dropped.
DISTINCT_TASK_ROWS = 250_000

# DuckDB spelling of the invoice-number rule, used by the SQL checks below.
_INVOICE_NO_SQL = ("CASE WHEN regexp_matches(invoice_no, '^[+-]?[0-9]+$') "
                   "THEN TRY_CAST(invoice_no AS INTEGER) END")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, INVOICE_LINES)


def invoice_number() -> F.Column:
    return plain_int32("invoice_no").alias("InvoiceNo")


def typed_invoices(raw: DataFrame) -> DataFrame:
    """The raw table in the classic eight-column invoice schema."""
    return raw.select(
        invoice_number(),
        F.col("stock_code").alias("StockCode"),
        F.col("description").alias("Description"),
        F.col("quantity").cast("int").alias("Quantity"),
        F.col("invoice_date").alias("InvoiceDate"),
        F.col("unit_price").cast("float").alias("UnitPrice"),
        F.col("customer_id").cast("int").alias("CustomerId"),
        F.col("country").alias("Country"))


# ---------------------------------------------------------------- projections

def invoice_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock code, description and unit price of every line."""
    return lines(spark, data_dir).select("stock_code", "description", "unit_price")


INVOICE_SELECT_COLUMNS_SQL = "SELECT stock_code, description, unit_price FROM invoice_lines"


def invoice_first_five_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five columns, chosen by position."""
    df = lines(spark, data_dir)
    return df.select(df.columns[0:5])


INVOICE_FIRST_FIVE_COLUMNS_SQL = (
    "SELECT invoice_no, stock_code, description, quantity, invoice_date FROM invoice_lines")


def invoice_high_value_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns plus ``HighValueItem``: unit price strictly above 100."""
    return lines(spark, data_dir).selectExpr("*", "(unit_price > 100) AS HighValueItem")


INVOICE_HIGH_VALUE_FLAG_SQL = (
    "SELECT *, (unit_price > 100) AS HighValueItem FROM invoice_lines")


def invoice_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line value ``UnitPrice * Quantity`` as ``LineTotal``, with invoice and item fields."""
    df = lines(spark, data_dir)
    return (df.withColumn("InvoiceValue", F.col("unit_price") * F.col("quantity"))
              .select(invoice_number(), F.col("description").alias("Description"),
                      F.col("unit_price").alias("UnitPrice"), F.col("quantity").alias("Quantity"),
                      F.col("InvoiceValue").cast("double").alias("InvoiceValue"))
              .withColumnRenamed("InvoiceValue", "LineTotal"))


INVOICE_LINE_TOTAL_SQL = f"""
SELECT {_INVOICE_NO_SQL} AS InvoiceNo, description AS Description, unit_price AS UnitPrice,
       quantity AS Quantity, CAST(unit_price * quantity AS DOUBLE) AS LineTotal
FROM invoice_lines"""


def invoice_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line-total projection with its computed total dropped again."""
    return invoice_line_total(spark, data_dir).drop("LineTotal")


INVOICE_LINE_FIELDS_SQL = f"""
SELECT {_INVOICE_NO_SQL} AS InvoiceNo, description AS Description, unit_price AS UnitPrice,
       quantity AS Quantity
FROM invoice_lines"""


# -------------------------------------------------------------------- filters

def invoice_bulk_pricey_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with quantity above 20 and unit price above 50."""
    df = lines(spark, data_dir)
    return df.where(F.col("quantity") > 20).where(F.col("unit_price") > 50)


INVOICE_BULK_PRICEY_LINES_SQL = (
    "SELECT * FROM invoice_lines WHERE quantity > 20 AND unit_price > 50")


def invoice_bulk_or_pricey_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with quantity above 100 or unit price above 20."""
    return lines(spark, data_dir).where((F.col("quantity") > 100) | (F.col("unit_price") > 20))


INVOICE_BULK_OR_PRICEY_LINES_SQL = (
    "SELECT * FROM invoice_lines WHERE quantity > 100 OR unit_price > 20")


def invoice_large_quantity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose quantity is more than 30."""
    return lines(spark, data_dir).filter(F.col("quantity") > 30)


INVOICE_LARGE_QUANTITY_LINES_SQL = "SELECT * FROM invoice_lines WHERE quantity > 30"


# ----------------------------------------------------------------- aggregates

def global_sums(df: DataFrame) -> DataFrame:
    """Total quantity and the truncated sum of unit prices (the inventory value).

    Prices carry two decimals, so they are summed as exact decimals and the
    sum is truncated toward zero into a 64-bit integer.
    """
    return df.agg(
        F.sum("quantity").cast("long").alias("TotalQuantity"),
        F.sum(F.col("unit_price").cast("decimal(18,2)")).cast("long").alias("InventoryValue"))


def invoice_global_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and the truncated sum of unit prices over all invoice lines."""
    return global_sums(lines(spark, data_dir))


INVOICE_GLOBAL_SUMS_SQL = """
SELECT CAST(sum(quantity) AS BIGINT) AS TotalQuantity,
       CAST(trunc(sum(CAST(unit_price AS DECIMAL(18,2)))) AS BIGINT) AS InventoryValue
FROM invoice_lines"""


def invoice_quantity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, largest and smallest quantity."""
    return lines(spark, data_dir).select(
        F.avg("quantity").alias("avg_purchases"), F.max("quantity").alias("max_purchases"),
        F.min("quantity").alias("min_purchases"))


INVOICE_QUANTITY_STATS_SQL = """
SELECT avg(quantity) AS avg_purchases, max(quantity) AS max_purchases,
       min(quantity) AS min_purchases
FROM invoice_lines"""


def invoice_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct known customers."""
    return lines(spark, data_dir).select(
        F.count_distinct("customer_id").alias("distinct_customers"))


INVOICE_DISTINCT_CUSTOMERS_SQL = (
    "SELECT count(DISTINCT customer_id) AS distinct_customers FROM invoice_lines")


def invoice_distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct known customers, relative standard deviation 0.1."""
    return lines(spark, data_dir).select(
        F.approx_count_distinct("customer_id", 0.1).alias("approx_customers"))


def invoice_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct (numeric) invoice numbers; NULL is not counted."""
    return lines(spark, data_dir).select(
        F.count_distinct(invoice_number()).alias("distinct_invoices"))


INVOICE_DISTINCT_INVOICES_SQL = (
    f"SELECT count(DISTINCT {_INVOICE_NO_SQL}) AS distinct_invoices FROM invoice_lines")


def invoice_distinct_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct invoice numbers; all unparsable numbers give one NULL row."""
    return lines(spark, data_dir).select(invoice_number()).distinct()


INVOICE_DISTINCT_NUMBERS_SQL = (
    f"SELECT DISTINCT {_INVOICE_NO_SQL} AS InvoiceNo FROM invoice_lines")


def distinct_rows(table: DataFrame, task_rows: int = DISTINCT_TASK_ROWS) -> DataFrame:
    """One copy of each distinct row.  Equal rows meet in tasks whose number grows with the table, so none holds much of it."""
    tasks = max(1, -(-table.count() // task_rows))
    return table.repartition(tasks, *table.columns).distinct()


def invoice_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct line (all eight columns; NULLs compare equal)."""
    return distinct_rows(lines(spark, data_dir))


INVOICE_DISTINCT_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"


def invoice_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (invoice number, customer); NULL keys form their own groups."""
    return (lines(spark, data_dir)
            .select(invoice_number(), F.col("customer_id").alias("CustomerId"))
            .groupBy("InvoiceNo", "CustomerId").count())


INVOICE_LINE_COUNTS_SQL = f"""
SELECT {_INVOICE_NO_SQL} AS InvoiceNo, customer_id AS CustomerId, count(*) AS count
FROM invoice_lines GROUP BY ALL"""


def invoice_quantity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of quantity per invoice number."""
    return (lines(spark, data_dir).select(invoice_number(), "quantity")
            .groupBy("InvoiceNo")
            .agg(F.avg("quantity").alias("avg_quantity"),
                 F.stddev_pop("quantity").alias("stddev_pop_quantity")))


INVOICE_QUANTITY_SPREAD_SQL = f"""
SELECT {_INVOICE_NO_SQL} AS InvoiceNo, avg(quantity) AS avg_quantity,
       stddev_pop(quantity) AS stddev_pop_quantity
FROM invoice_lines GROUP BY ALL"""


def month_counts(df: DataFrame) -> DataFrame:
    """Distinct invoice numbers issued per UTC calendar month."""
    return (df.select(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"),
                      invoice_number())
              .groupBy("year", "month")
              .agg(F.count_distinct("InvoiceNo").alias("invoices")))


def invoice_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoices issued in each calendar month (UTC)."""
    return month_counts(lines(spark, data_dir))


INVOICE_MONTH_COUNTS_SQL = f"""
SELECT CAST(year(invoice_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(invoice_date AT TIME ZONE 'UTC') AS INTEGER) AS month,
       count(DISTINCT {_INVOICE_NO_SQL}) AS invoices
FROM invoice_lines GROUP BY ALL"""


def busiest_invoice_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar month with the most invoices; the earliest wins a tie."""
    return (month_counts(lines(spark, data_dir))
            .orderBy(F.desc("invoices"), "year", "month").limit(1))


BUSIEST_INVOICE_MONTH_SQL = f"""
SELECT year, month, invoices FROM ({INVOICE_MONTH_COUNTS_SQL})
ORDER BY invoices DESC, year, month LIMIT 1"""


def top_items(df: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` stock codes with the largest net quantity, ranked 1..k."""
    totals = (df.groupBy("stock_code")
                .agg(F.sum("quantity").cast("long").alias("total_quantity")))
    ranked = top_n(totals, [F.desc("total_quantity"), F.asc("stock_code")], k, "rank")
    return ranked.select("rank", "stock_code", "total_quantity")


def top_selling_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four stock codes with the highest total quantity sold."""
    return top_items(lines(spark, data_dir), 4)


TOP_SELLING_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, stock_code) AS INTEGER) AS rank,
       stock_code, total_quantity
FROM (SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM invoice_lines GROUP BY stock_code)
ORDER BY total_quantity DESC, stock_code LIMIT 4"""


def country_top_items(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per country, the three stock codes with the highest net quantity."""
    totals = (lines(spark, data_dir).groupBy("country", "stock_code")
              .agg(F.sum("quantity").cast("long").alias("total_quantity")))
    ranked = top_n_per_group(totals, ["country"],
                             [F.desc("total_quantity"), F.asc("stock_code")], k)
    return ranked.select("country", "rn", "stock_code", "total_quantity")


COUNTRY_TOP_ITEMS_SQL = """
SELECT country, rn, stock_code, total_quantity FROM (
  SELECT country, stock_code, total_quantity,
         CAST(row_number() OVER (PARTITION BY country
                                 ORDER BY total_quantity DESC, stock_code) AS INTEGER) AS rn
  FROM (SELECT country, stock_code, CAST(sum(quantity) AS BIGINT) AS total_quantity
        FROM invoice_lines GROUP BY country, stock_code))
WHERE rn <= 3"""


def country_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct known customers per country."""
    return (lines(spark, data_dir).groupBy("country")
            .agg(F.count_distinct("customer_id").alias("customers")))


COUNTRY_DISTINCT_CUSTOMERS_SQL = """
SELECT country, count(DISTINCT customer_id) AS customers FROM invoice_lines GROUP BY country"""


def country_distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct known customers per country (rsd 0.1)."""
    return (lines(spark, data_dir).groupBy("country")
            .agg(F.approx_count_distinct("customer_id", 0.1).alias("approx_customers")))


# ------------------------------------------------------------ sorts and limits

def invoice_sort_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line in ascending unit price, NULL prices first (a range-partitioned sort).

    Lines of equal price are ordered by a hash of the whole line.  The range
    partitioner can then split a price shared by a large share of the lines
    across tasks instead of sorting all of them in one; the hash is
    deterministic, so a retried task reproduces the same order.
    """
    df = lines(spark, data_dir)
    return df.orderBy(F.col("unit_price").asc_nulls_first(), F.xxhash64(*df.columns))


def invoice_top_quantity_lines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten lines with the largest quantity, cheaper first among equals."""
    df = lines(spark, data_dir)
    order = [F.col("quantity").desc_nulls_last(), F.col("unit_price").asc_nulls_first()]
    ranked = top_n(df, order, k, "position")
    return ranked.select(*df.columns, "position")


INVOICE_TOP_QUANTITY_LINES_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY quantity DESC NULLS LAST,
                                           unit_price ASC NULLS FIRST) AS INTEGER) AS position
FROM invoice_lines ORDER BY quantity DESC NULLS LAST, unit_price ASC NULLS FIRST LIMIT 10"""


def invoice_description_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five description values (NULL kept)."""
    return lines(spark, data_dir).select("description").limit(n)


# ----------------------------------------------------------------- profiling

def invoice_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of quantity, unit price, customer id."""
    return describe_numeric(lines(spark, data_dir), ["quantity", "unit_price", "customer_id"])


INVOICE_DESCRIBE_NUMERIC_SQL = describe_sql("invoice_lines", ["quantity", "unit_price", "customer_id"])


def invoice_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of quantity and unit price (bounded-memory sketch)."""
    return approx_quartiles(lines(spark, data_dir), ["quantity", "unit_price"])


# ------------------------------------------------------------------ CSV files

def load_typed_invoices(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Load landed invoice CSV text into the typed invoice table.

    Reads the CSV (header, the eight-column schema, time pattern
    ``M/d/yyyy H:m``) permissively: a field that does not parse as its type,
    such as a cancellation's invoice number, becomes NULL and its row is
    kept.  The typed table is written as Parquet to ``output_path`` and
    returned from there.
    """
    use_utc(spark)
    typed = read_typed_csv(spark, csv_path, INVOICE_SCHEMA, INVOICE_TIME_FORMAT)
    typed.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def infer_invoice_types(spark: SparkSession, csv_path: str) -> DataFrame:
    """The column types Spark infers for landed invoice CSV text (no schema given)."""
    return inferred_types(read_inferred_csv(spark, csv_path))


def csv_roundtrip(spark: SparkSession, typed: DataFrame, path: str) -> DataFrame:
    """Write typed invoices as CSV (header, NULL as empty, ``M/d/yyyy H:m``) and read them back."""
    write_csv(typed, path, timestamp_format=INVOICE_TIME_FORMAT)
    return read_typed_csv(spark, path, INVOICE_SCHEMA, INVOICE_TIME_FORMAT)


def invoice_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines after a round trip through CSV with the fixed schema."""
    return csv_roundtrip(spark, typed_invoices(lines(spark, data_dir)),
                         new_work_path(spark, "invoice-csv"))


INVOICE_CSV_ROUNDTRIP_SQL = f"""
SELECT {_INVOICE_NO_SQL} AS InvoiceNo, stock_code AS StockCode, description AS Description,
       quantity AS Quantity, invoice_date AS InvoiceDate, CAST(unit_price AS FLOAT) AS UnitPrice,
       customer_id AS CustomerId, country AS Country
FROM invoice_lines"""


# ------------------------------------------------------------- sales report

def invoice_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, invoices and lines per country and calendar month (UTC).

    Revenue sums unit price times quantity over all lines, so cancellations
    and adjustments net off; invoices counts distinct numeric invoice numbers.
    One hash aggregation with a map-side partial step; the distinct count
    shuffles on (country, month, invoice), which spreads the dominant country.
    """
    df = lines(spark, data_dir)
    return (df.select("country", F.year("invoice_date").alias("year"),
                      F.month("invoice_date").alias("month"), invoice_number(),
                      (F.col("unit_price") * F.col("quantity")).alias("value"))
              .groupBy("country", "year", "month")
              .agg(F.sum("value").alias("revenue"),
                   F.count_distinct("InvoiceNo").alias("invoices"),
                   F.count(F.lit(1)).alias("lines")))


INVOICE_COUNTRY_REVENUE_SQL = f"""
SELECT country, CAST(year(invoice_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(invoice_date AT TIME ZONE 'UTC') AS INTEGER) AS month,
       sum(unit_price * quantity) AS revenue, count(DISTINCT {_INVOICE_NO_SQL}) AS invoices,
       count(*) AS lines
FROM invoice_lines GROUP BY ALL"""


def invoice_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled invoices and quantity per country and UTC month.

    An invoice is cancelled when its number starts with ``C``.  invoices and
    cancelled_invoices count distinct invoice numbers (as text);
    quantity_sold sums the quantity of the other lines, quantity_cancelled the
    (negated) quantity of the cancellation lines; the rates divide
    cancellations by all invoices and by the quantity sold (NULL when there is
    nothing to divide by).
    """
    df = lines(spark, data_dir)
    cancelled = F.col("invoice_no").startswith("C")
    counts = (df.select("country", F.year("invoice_date").alias("year"),
                        F.month("invoice_date").alias("month"), "invoice_no", "quantity",
                        cancelled.alias("is_cancel"))
                .groupBy("country", "year", "month")
                .agg(F.count_distinct("invoice_no").alias("invoices"),
                     F.count_distinct(F.when(F.col("is_cancel"), F.col("invoice_no")))
                      .alias("cancelled_invoices"),
                     F.sum(F.when(~F.col("is_cancel"), F.col("quantity")).otherwise(0))
                      .cast("long").alias("quantity_sold"),
                     F.sum(F.when(F.col("is_cancel"), -F.col("quantity")).otherwise(0))
                      .cast("long").alias("quantity_cancelled")))
    return counts.select(
        "country", "year", "month", "invoices", "cancelled_invoices",
        (F.col("cancelled_invoices") / F.col("invoices")).alias("invoice_cancellation_rate"),
        "quantity_sold", "quantity_cancelled",
        F.when(F.col("quantity_sold") != 0, F.col("quantity_cancelled") / F.col("quantity_sold"))
         .alias("quantity_cancellation_rate"))


INVOICE_CANCELLATION_RATE_SQL = """
WITH c AS (
  SELECT country, CAST(year(invoice_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(invoice_date AT TIME ZONE 'UTC') AS INTEGER) AS month,
         count(DISTINCT invoice_no) AS invoices,
         count(DISTINCT CASE WHEN starts_with(invoice_no, 'C') THEN invoice_no END)
           AS cancelled_invoices,
         CAST(sum(CASE WHEN NOT starts_with(invoice_no, 'C') THEN quantity ELSE 0 END) AS BIGINT)
           AS quantity_sold,
         CAST(sum(CASE WHEN starts_with(invoice_no, 'C') THEN -quantity ELSE 0 END) AS BIGINT)
           AS quantity_cancelled
  FROM invoice_lines GROUP BY ALL)
SELECT country, year, month, invoices, cancelled_invoices,
       cancelled_invoices / invoices AS invoice_cancellation_rate, quantity_sold,
       quantity_cancelled,
       CASE WHEN quantity_sold <> 0 THEN quantity_cancelled / quantity_sold END
         AS quantity_cancellation_rate
FROM c"""


# ----------------------------------------------------------------- deliveries
def merge_monthly(table: DataFrame, path: str) -> DataFrame:
    """Apply the lines month by month to the invoice table in ``path``; an invoice that comes again replaces its old lines."""
    merged = DeliveredTable(table.sparkSession, path, "invoice_no", F.date_format("invoice_date", "yyyy-MM"))
    months = table.select(F.trunc("invoice_date", "month").alias("month")).distinct().orderBy("month").collect()
    for (month,) in months:
        start = F.lit(month)
        merged.apply(table.filter((F.col("invoice_date") >= start.cast("timestamp"))
                                  & (F.col("invoice_date") < F.add_months(start, 1).cast("timestamp"))))
    return merged.read(table.schema)


def invoice_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice table after all monthly deliveries, each invoice as it was delivered last."""
    return merge_monthly(lines(spark, data_dir), new_work_path(spark, "invoices"))


INVOICE_MONTHLY_MERGE_SQL = """
SELECT * FROM invoice_lines
QUALIFY date_trunc('month', invoice_date AT TIME ZONE 'UTC')
        = max(date_trunc('month', invoice_date AT TIME ZONE 'UTC')) OVER (PARTITION BY invoice_no)"""
