"""Reports whose registered form must return or write something."""

from tillroll.plans import jobs


def test_active_customers_has_rows(spark, small_tables):
    assert jobs.active_customers(spark, small_tables).count() > 0


def test_dropped_lines_are_quarantined(spark, small_tables, workdir):
    counts = {r.reason: r.lines for r in jobs.dropped_lines_by_reason(spark, small_tables, str(workdir / "q")).collect()}
    written = {r.reason: r["count"] for r in spark.read.parquet(str(workdir / "q")).groupBy("reason").count().collect()}
    assert written == {reason: n for reason, n in counts.items() if reason != "kept" and n}
