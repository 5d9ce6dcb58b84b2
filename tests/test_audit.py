"""Audited loads and the live dashboard, on exports made up for the test."""

import os

import pytest
from tillroll.operators.markets import kpis_by_country
from tillroll.plans.audit import audited_sales_load
from tillroll.streaming import live
from tillroll.streaming.live import live_sales_dashboard, read_dashboard

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
GOOD = "1,A,MUG,2,1/5/2024 10:00,2.5,17,France\n"


def export(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(HEADER + "".join(lines), encoding="latin-1")


def test_broken_and_suspect_exports_are_held_back(spark, workdir):
    folder = workdir / "in"
    export(folder, "good.csv", GOOD, GOOD, "2,A,MUG,-1,junk,2.5,17,France\n", "3,A,MUG,1,junk,2.5,NA,France\n")
    export(folder, "number.csv", GOOD, "C1,A,MUG,-1,1/5/2024 10:00,free,17,France\n")
    export(folder, "date.csv", GOOD, "1,A,MUG,2,2/30/2024 10:00,2.5,17,France\n")
    export(folder, "no date.csv", "1,A,MUG,2,NA,2.5,17,France\n")
    export(folder, "later.csv", *[GOOD] * 3, "1,A,MUG,2,1/1/2025 0:01,2.5,17,\n")
    export(folder, "half.csv", GOOD, "1,A,MUG,2,1/1/2025 0:00,2.5,17,\n")
    export(folder, "returns.csv", "C1,A,MUG,-1,1/5/2024 10:00,1,17,France\n")
    found = audited_sales_load(spark, str(folder), str(workdir / "sales"), str(folder), 0.25, "2025-01-01", str(workdir / "held"))
    assert {row.source_file: tuple(row)[1:] for row in found.collect()} == {
        "good.csv": (4, 2, 0, 0, True, 2),
        "number.csv": (2, 1, 1, 0, False, 0),
        "date.csv": (2, 1, 1, 0, False, 0),
        "no date.csv": (1, 0, 1, 0, False, 0),
        "later.csv": (4, 4, 0, 1, True, 4),
        "half.csv": (2, 2, 0, 1, False, 0),
        "returns.csv": (1, 0, 0, 0, True, 0),
    }
    held = spark.read.parquet(str(workdir / "held")).filter("finding = 'unreadable'")
    assert sorted(row.date_text for row in held.collect()) == ["1/5/2024 10:00", "2/30/2024 10:00", "NA"]


def run_dashboard(spark, workdir):
    """One run over the exports that have landed; the figures as (orders, customers) of each market."""
    output = str(workdir / "dashboard")
    live_sales_dashboard(spark, str(workdir / "in"), str(workdir / "sales"), output, str(workdir / "check"), "live_once").awaitTermination()
    return {row.country: (row.total_orders, row.total_customers) for row in read_dashboard(spark, output).collect()}


@pytest.fixture()
def live_once(spark):
    yield
    spark.sql("DROP VIEW IF EXISTS live_once")
    spark.sql("DROP TABLE IF EXISTS live_once_loads")


def test_dashboard_reads_each_export_once(spark, workdir, monkeypatch, live_once):
    export(workdir / "in", "a.csv", GOOD, GOOD, "2,A,MUG,1,1/5/2024 10:00,2.5,18,\n", "3,A,MUG,1,1/5/2024 10:00,2.5,19,a'b:c%+ \n")
    add = live.append_sales

    def add_then_move_exports(*args):
        version = add(*args)
        (workdir / "in" / "a.csv").rename(workdir / "a.csv")
        return version

    monkeypatch.setattr(live, "append_sales", add_then_move_exports)
    assert run_dashboard(spark, workdir) == {"France": (1, 1), None: (1, 1), "a'b:c%+ ": (1, 1)}
