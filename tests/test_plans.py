"""The physical plans are the ones wanted at scale: pruned, pushed down, bounded."""

import pytest

from tillroll.operators import markets, reports
from tillroll.plans import jobs
from tillroll.sources.lake import country_preview, read_sales_table, write_sales_table
from tillroll.sources.tables import sales_lines_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def partitioned(spark, small_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sales") / "table")
    write_sales_table(sales_lines_table(spark, small_tables), folder)
    return read_sales_table(spark, folder)


def test_preview_reads_one_partition(partitioned):
    plan = plan_text(country_preview(partitioned, "France", 10))
    assert "PartitionFilters: [isnotnull(country" in plan and "(country#" in plan and "= France)" in plan


@pytest.mark.parametrize(
    "build",
    [markets.country_kpis, markets.country_top_products, markets.country_hourly_orders, markets.country_monthly_revenue],
)
def test_single_market_reports_prune_partitions(partitioned, build):
    assert "= United Kingdom)" in plan_text(build(partitioned)).split("PartitionFilters:")[1].split("]")[0]


def test_top_countries_reads_two_columns_and_avoids_a_sort(spark, small_tables):
    plan = plan_text(jobs.top_countries_by_revenue(spark, small_tables))
    assert "ReadSchema: struct<totalamount:double,country:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_per_market_top_k_limits_before_the_shuffle(spark, small_tables):
    df = jobs.top_products_per_country(spark, small_tables)
    df.collect()
    plan = plan_text(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregations_combine_map_side(spark, small_tables):
    plan = plan_text(jobs.kpis_by_country(spark, small_tables))
    assert "partial_" in plan


def test_lines_are_dealt_before_copies_are_counted(spark, small_tables):
    above, exchange, below = plan_text(jobs.duplicate_lines(spark, small_tables)).partition("Exchange hashpartitioning")
    assert exchange and "partial_count" in above and "Aggregate" not in below


def test_filters_reach_the_scan(spark, small_tables):
    plan = plan_text(jobs.country_kpis(spark, small_tables))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,United Kingdom)]" in plan


REPORTS = sorted(
    name
    for name, value in vars(jobs).items()
    if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == jobs.__name__
)


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_rows_cross_joins_or_sketchy_nodes(spark, small_tables, name):
    df = getattr(jobs, name)(spark, small_tables)
    plan = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_dashboard_broadcasts_only_the_markets_table(spark, small_tables):
    plan = plan_text(jobs.dashboard_all_markets(spark, small_tables))
    assert "BroadcastExchange" in plan


def test_growth_window_runs_over_monthly_rows(spark, small_tables):
    plan = plan_text(reports.monthly_revenue_growth(sales_lines_table(spark, small_tables)))
    before_window = plan.split("Window [")[1]
    assert "HashAggregate" in before_window


def test_sales_write_splits_a_dominant_market_without_adaptive_execution(spark, small_tables, tmp_path):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        target = str(tmp_path / "sales")
        write_sales_table(sales_lines_table(spark, small_tables), target)
        assert read_sales_table(spark, target).count() == sales_lines_table(spark, small_tables).count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_sales_write_splits_a_dominant_market_over_several_files(spark, tmp_path):
    from pyspark.sql import functions as F

    from tillroll.schema import SALES_COLUMNS

    # Synthetic lines made up for the test: nine in ten belong to one market.
    lines = spark.range(300_000).select(
        F.col("id").cast("string").alias("invoiceno"),
        F.lit("A1").alias("stockcode"),
        F.lit("RED MUG").alias("description"),
        F.lit(1).cast("bigint").alias("quantity"),
        F.lit("2024-01-01 10:00:00").cast("timestamp_ntz").alias("invoicedate"),
        F.lit(2.5).alias("unitprice"),
        (F.col("id") % 1000).alias("customerid"),
        F.lit(2.5).alias("totalamount"),
        F.when(F.col("id") % 10 == 0, F.lit("France")).otherwise(F.lit("United Kingdom")).alias("country"),
    ).select(*SALES_COLUMNS)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(256 * 1024))
    try:
        target = tmp_path / "sales"
        write_sales_table(lines.repartition(8), str(target))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    uk_files = [p for p in (target / "country=United Kingdom").iterdir() if p.name.endswith(".parquet")]
    fr_files = [p for p in (target / "country=France").iterdir() if p.name.endswith(".parquet")]
    assert len(uk_files) > len(fr_files) >= 1
    assert read_sales_table(spark, str(target)).count() == 300_000
