"""Registering the sales folder as a SQL table, again and again, in one session."""
from pyspark.sql import functions as F

from tillroll.schema import SALES_SCHEMA
from tillroll.sources import lake
from tillroll.sources.lake import query_sales, read_sales_table, register_sales_table, write_sales_table
from tillroll.sources.tables import sales_lines_table


def test_register_replaces_a_shadowing_view_and_an_earlier_table(spark, small_tables, data_root, workdir):
    lines = sales_lines_table(spark, small_tables)
    folder = str(workdir / "sales")
    write_sales_table(lines, folder)
    register_sales_table(spark, folder, "sales_reg")
    # A view of the same name, as an ad hoc query over other tables would leave behind.
    sales_lines_table(spark, f"{data_root}/odd").limit(3).createOrReplaceTempView("sales_reg")
    table = register_sales_table(spark, folder, "sales_reg")
    assert table.count() == lines.count()
    counted = query_sales(spark, "SELECT count(*) AS n FROM sales_reg WHERE country = :c", c="France").first().n
    assert counted == lines.filter("country = 'France'").count()
    spark.sql("DROP TABLE sales_reg")


def test_only_lines_of_small_markets_are_shuffled(spark, workdir, monkeypatch):
    shuffled, rebalanced = [], lake.rebalanced

    def record(df, partition_by):
        shuffled.extend(row[0] for row in df.select(partition_by).distinct().collect())
        return rebalanced(df, partition_by)

    monkeypatch.setattr(lake, "rebalanced", record)
    monkeypatch.setattr(lake, "LARGE_MARKET", 50)
    country = F.when(F.col("id") < 80, "Large").when(F.col("id") < 90, "Small").when(F.col("id") < 95, "")
    given = {"quantity": F.col("id"), "country": country}
    lines = spark.range(100).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SALES_SCHEMA.fields])
    lake.write_sales_table(lines, str(workdir / "sales"))
    assert set(shuffled) == {"Small", "", None}
    found = {(row.quantity, row.country) for row in lake.read_sales_table(spark, str(workdir / "sales")).collect()}
    assert found == {(i, "Large" if i < 80 else "Small" if i < 90 else None) for i in range(100)}


def test_large_markets_are_found_in_one_count_of_the_lines(spark, monkeypatch):
    gathered = []
    monkeypatch.setattr(lake, "rebalanced", lambda df, partition_by: gathered.append(df) or df)
    monkeypatch.setattr(lake, "LARGE_MARKET", 10)
    monkeypatch.setattr(lake, "LARGE_SHARE", 0.3)
    # Lines without a market count towards the whole: 30 of 100 lines are large, 29 are not.
    country = F.when(F.col("id") < 30, "Large").when(F.col("id") < 59, "Small")
    lines = spark.range(100).select("id", country.alias("country"))

    def counted_again(df):
        raise AssertionError("the lines are read once more only to count them")

    with monkeypatch.context() as counting:
        counting.setattr(type(lines), "count", counted_again)
        with lake.few_files(lines, "country") as laid_out:
            assert sorted(row.id for row in laid_out.collect()) == list(range(100))
            assert {row.country for row in gathered[0].collect()} == {"Small", None}
