import pytest
from pyspark.sql import functions as F

from sluice.plans import retail
from tests.support import assert_matches_sql, duck

WITH_SQL = [
    "invoice_select_columns", "invoice_first_five_columns", "invoice_high_value_flag",
    "invoice_line_total", "invoice_line_fields", "invoice_bulk_pricey_lines",
    "invoice_bulk_or_pricey_lines",
    "invoice_large_quantity_lines", "invoice_global_sums", "invoice_quantity_stats",
    "invoice_distinct_customers", "invoice_distinct_invoices", "invoice_distinct_numbers",
    "invoice_distinct_lines", "invoice_line_counts", "invoice_quantity_spread",
    "invoice_month_counts", "busiest_invoice_month", "top_selling_items", "country_top_items",
    "country_distinct_customers", "invoice_country_revenue", "invoice_cancellation_rate",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("which", ["mid", "odd"])
def test_matches_sql(spark, mid_dir, odd_dir, name, which):
    data_dir = mid_dir if which == "mid" else odd_dir
    df = getattr(retail, name)(spark, data_dir)
    sql = getattr(retail, name.upper() + "_SQL")
    assert_matches_sql(df, data_dir, sql, rel=1e-7)


def test_distinct_lines_meet_in_small_tasks(spark, tmp_path, monkeypatch):
    """Made-up lines, each twice: more lines make more tasks, and equal ones still meet, zeros of either sign included."""
    monkeypatch.setattr(retail.distinct_rows, "__defaults__", (50,))
    rows = [(k, None, price) for k in range(500) for price in (0.0, -0.0, float("nan"), float("nan"))]
    spark.createDataFrame(rows, "quantity int, description string, unit_price double").write.parquet(f"{tmp_path}/invoice_lines.parquet")
    found = retail.invoice_distinct_lines(spark, str(tmp_path))
    assert found.count() == 1000
    assert found.rdd.getNumPartitions() == 40


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_top_quantity_lines(spark, mid_dir, odd_dir, which):
    data_dir = mid_dir if which == "mid" else odd_dir
    df = retail.invoice_top_quantity_lines(spark, data_dir)
    assert df.columns[-1] == "position"
    got = [(r.position, r.quantity, r.unit_price) for r in df.collect()]
    sql = retail.INVOICE_TOP_QUANTITY_LINES_SQL.replace("SELECT *,", "SELECT quantity, unit_price,")
    _, expected = duck(data_dir, sql)
    assert [g[0] for g in got] == list(range(1, 11))
    assert [(g[1], g[2]) for g in got] == [(e[0], e[1]) for e in expected]


def test_sort_by_price_orders_all_rows(spark, odd_dir):
    rows = retail.invoice_sort_by_price(spark, odd_dir).select("unit_price").collect()
    _, n = duck(odd_dir, "SELECT count(*) FROM invoice_lines")
    assert len(rows) == n[0][0]
    prices = [r[0] for r in rows]
    nulls = sum(p is None for p in prices)
    assert all(p is None for p in prices[:nulls])
    rest = prices[nulls:]
    assert all(a <= b for a, b in zip(rest, rest[1:]))


def test_approx_distinct_within_bound(spark, mid_dir):
    approx = retail.invoice_distinct_customers_approx(spark, mid_dir).first()[0]
    exact = retail.invoice_distinct_customers(spark, mid_dir).first()[0]
    assert abs(approx - exact) <= 0.3 * exact
    per = (retail.country_distinct_customers_approx(spark, mid_dir)
           .join(retail.country_distinct_customers(spark, mid_dir), "country").collect())
    for row in per:
        assert abs(row.approx_customers - row.customers) <= 0.3 * row.customers


def test_preview_has_five_rows(spark, mid_dir):
    assert retail.invoice_description_preview(spark, mid_dir).count() == 5


def test_invoice_number_rule(spark):
    # made-up invoice numbers covering each spelling
    df = spark.createDataFrame([("10000012",), ("C10000012",), ("A1",), ("99999999999",), (None,),
                                ("-5",)], "invoice_no string")
    got = [r[0] for r in df.select(retail.invoice_number()).collect()]
    assert got == [10000012, None, None, None, None, -5]


def test_distinct_counts_differ_by_null(spark, odd_dir):
    numbers = retail.invoice_distinct_numbers(spark, odd_dir)
    distinct = retail.invoice_distinct_invoices(spark, odd_dir).first()[0]
    has_null = numbers.filter(F.col("InvoiceNo").isNull()).count()
    assert numbers.count() == distinct + has_null


def test_quartiles_approx_rank_error(spark, mid_dir):
    got = retail.invoice_quartiles_approx(spark, mid_dir).collect()
    for column in ("quantity", "unit_price"):
        _, vals = duck(mid_dir, f"SELECT {column} FROM invoice_lines WHERE {column} IS NOT NULL "
                                f"ORDER BY 1")
        values = [v[0] for v in vals]
        n = len(values)
        for row, p in zip(got, (0.25, 0.5, 0.75)):
            v = row[column]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_csv_roundtrip_keeps_values(spark, mid_dir, odd_dir, which):
    data_dir = mid_dir if which == "mid" else odd_dir
    df = retail.invoice_csv_roundtrip(spark, data_dir)
    assert_matches_sql(df, data_dir, retail.INVOICE_CSV_ROUNDTRIP_SQL)


def test_csv_roundtrip_odd_text(spark, tmp_path):
    # made-up descriptions with delimiters, quotes, spaces and line breaks
    texts = ['', 'TWO\nLINES', 'OLD\rBREAK', 'RED, WHITE MUG', 'SIGN "HOME"', 'TRAILING  ', '  LEADING', None]
    rows = [(i, "1", t, 1, None, 1.5, None, "X") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, retail.INVOICE_SCHEMA)
    back = retail.csv_roundtrip(spark, df, str(tmp_path / "csv")).orderBy("InvoiceNo")
    assert [r.Description for r in back.collect()] == texts


def test_command_line_runs_a_job(spark, small_dir, tmp_path):
    from sluice.__main__ import main

    out = str(tmp_path / "top")
    main(["plans.retail.top_selling_items", small_dir, "--output", out])
    assert spark.read.parquet(out).columns == ["rank", "stock_code", "total_quantity"]


@pytest.mark.parametrize("prices,expected", [([1.2, 1.5], 2), ([3_000_000_000.25, 0.25], 3_000_000_000),
                                             ([-2.7], -2), ([None], None)])
def test_inventory_value_truncates(spark, prices, expected):
    df = spark.createDataFrame([(1, p) for p in prices], "quantity int, unit_price double")
    assert retail.global_sums(df).first().InventoryValue == expected
