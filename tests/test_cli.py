"""The command line lists and runs reports."""

from tillroll.__main__ import main, report_names
from tillroll.session import recommended_conf


def test_lists_reports(capsys):
    main(["reports"])
    names = capsys.readouterr().out.split()
    assert "order_value_by_country" in names and names == report_names()


def test_runs_a_report_to_parquet(spark, small_tables, workdir):
    out = str(workdir / "aov")
    main(["report", "order_value_by_country", small_tables, "--out", out])
    assert spark.read.parquet(out).columns == ["country", "total_orders", "total_revenue", "avg_order_value"]


def test_large_settings_use_bigger_splits():
    small, large = recommended_conf(8), recommended_conf(8, large=True)
    assert int(large["spark.sql.files.maxPartitionBytes"]) > int(small["spark.sql.files.maxPartitionBytes"])
    assert large["spark.sql.adaptive.enabled"] == "true"
