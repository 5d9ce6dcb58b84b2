"""Loads take every landed file, never lose the old table, and show in SQL at once."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans.refresh import run_sales_etl
from tillroll.sources import lake
from tillroll.sources.lake import append_sales_once, read_sales_table, register_sales_table
from tillroll.sources.landed import object_key, read_sales_csv

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def export(folder, name, country, age_days=0, quantity="2", price="2.5"):
    """One export with a single made-up line."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(HEADER + f"1,A,MUG,{quantity},1/5/2024 10:00,{price},17,{country}\n", encoding="latin-1")
    stamp = 1_700_000_000 - age_days * 86_400
    os.utime(path, (stamp, stamp))


def markets(spark, target):
    return sorted(row.country for row in read_sales_table(spark, str(target)).collect())


@pytest.mark.parametrize("failing_move", [1, 2])
def test_a_failed_publish_keeps_the_old_rows(spark, workdir, monkeypatch, failing_move):
    export(workdir / "one", "a.csv", "France")
    export(workdir / "two", "a.csv", "Spain")
    target = str(workdir / "sales")
    run_sales_etl(spark, str(workdir / "one"), target)
    move, calls = lake.move_children, []

    def fail_once(*args):
        calls.append(args)
        if len(calls) == failing_move:
            raise OSError("made up for the test")
        move(*args)

    monkeypatch.setattr(lake, "move_children", fail_once)
    with pytest.raises(RuntimeError, match="old table is back"):
        run_sales_etl(spark, str(workdir / "two"), target)
    assert markets(spark, target) == ["France"]


def test_dynamic_overwrite_mode_and_sql_table(spark, workdir):
    export(workdir / "one", "a.csv", "France")
    export(workdir / "two", "a.csv", "Spain")
    target = str(workdir / "sales")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        run_sales_etl(spark, str(workdir / "one"), target)
        register_sales_table(spark, target)
        run_sales_etl(spark, str(workdir / "two"), target)
        assert markets(spark, target) == ["Spain"]
        assert [row.country for row in spark.sql("SELECT country FROM sales").collect()] == ["Spain"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        spark.sql("DROP TABLE IF EXISTS sales")


def test_an_append_that_runs_again_adds_nothing(spark, workdir, monkeypatch):
    target, written = str(workdir / "sales"), str(workdir / "_appended" / "0")
    for market in ("France", "Spain", "Norway"):
        export(workdir / "in", f"{market}.csv", market)
    run_sales_etl(spark, str(workdir / "in"), str(workdir / "other"))
    lines = read_sales_table(spark, str(workdir / "other"))
    move, calls = lake.move_children, []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("made up for the test")
        move(*args)

    monkeypatch.setattr(lake, "move_children", stop_at_second)
    with pytest.raises(OSError):
        append_sales_once(lines, target, written)
    assert len(markets(spark, target)) == 1
    for _ in range(2):
        append_sales_once(lines, target, written)
        assert markets(spark, target) == ["France", "Norway", "Spain"]


def test_number_spellings(spark, workdir):
    export(workdir / "good", "a.csv", "France", quantity="6.0", price="1e1")
    assert [(row.quantity, row.unitprice) for row in read_sales_csv(spark, str(workdir / "good")).collect()] == [(6, 10.0)]
    for name, odd in {"suffix": {"price": "2.5d"}, "fraction": {"quantity": "6.5"}}.items():
        export(workdir / name, "a.csv", "France", **odd)
        with pytest.raises(Exception, match="is not a number"):
            read_sales_csv(spark, str(workdir / name)).collect()


def test_object_keys_are_as_stored(spark, workdir):
    export(workdir / "in", "new year + 5%.csv", "France")
    lines = read_sales_csv(spark, str(workdir / "in"), key_root=str(workdir / "in"))
    assert [row.source_file for row in lines.collect()] == ["new year + 5%.csv"]


def test_only_encoded_paths_are_decoded(spark):
    paths = ["file:/in/day/a+1.csv", "file:/in/day/a+1%20%2520.csv", "file:/out/a.csv"]
    key = object_key(F.col("path"), "/in")
    rows = spark.createDataFrame([(path,) for path in paths], "path string").select(key.alias("key")).collect()
    assert [row.key for row in rows] == ["day/a+1.csv", "day/a+1 %20.csv", None]
    assert "CASE WHEN contains(path, '%') THEN url_decode" in str(key)
