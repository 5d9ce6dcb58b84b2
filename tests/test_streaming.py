"""Streaming loads and monitors end equal to the batch jobs, across restarts."""

import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.golden import GOLDEN_TEXT, write_export
from tillroll.functions.measures import money_sum
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.quality import file_load_counts, file_quality_counts
from tillroll.schema import UPLOAD_EVENT_SCHEMA
from tillroll.sources.lake import read_sales_table
from tillroll.sources.landed import read_sales_csv
from tillroll.streaming import monitors, notifications

HEADER, *LINES = GOLDEN_TEXT.splitlines()
# Two exports made up for the test: the golden lines split by position, plus a late line.
FIRST = "\n".join([HEADER, *LINES[0::2]]) + "\n"
SECOND = "\n".join([HEADER, *LINES[1::2], "1002,A1,RED MUG,1,2/1/2011 9:59,2.50,102,United Kingdom"]) + "\n"


def land(folder, name, text, arrival):
    path = write_export(folder / "landing" / "2011", name=name, text=text)
    os.utime(path, (arrival, arrival))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def batch_clean(spark, folder):
    return clean_lines(read_sales_csv(spark, str(folder)))


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def dirs(workdir):
    return workdir / "bucket", str(workdir / "ck"), str(workdir / "out")


def test_running_country_revenue(spark, dirs):
    bucket, checkpoint, output = dirs
    land(bucket, "a.csv", FIRST, 1_000_000)
    run(monitors.stream_country_revenue(spark, str(bucket), output, checkpoint))
    land(bucket, "b.csv", SECOND, 2_000_000)
    run(monitors.stream_country_revenue(spark, str(bucket), output, checkpoint))
    got = {r.country: (r.revenue, r.lines) for r in monitors.read_country_revenue(spark, output).collect()}
    kept = batch_clean(spark, bucket)
    expected = {
        r.country: (r.revenue, r.lines)
        for r in kept.groupBy("country").agg(money_sum().alias("revenue"), F.count(F.lit(1)).alias("lines")).collect()
    }
    assert got == expected


def test_hourly_windows_count_late_lines(spark, dirs):
    bucket, checkpoint, output = dirs
    land(bucket, "a.csv", FIRST, 1_000_000)
    run(monitors.stream_hourly_revenue_windows(spark, str(bucket), output, checkpoint))
    land(bucket, "b.csv", SECOND, 2_000_000)
    run(monitors.stream_hourly_revenue_windows(spark, str(bucket), output, checkpoint))
    got = {(r.country, r.window_start): (r.window_end, r.revenue, r.lines)
           for r in monitors.read_hourly_revenue_windows(spark, output).collect()}
    nine = got[("United Kingdom", datetime(2011, 2, 1, 9))]
    assert nine == (datetime(2011, 2, 1, 10), 12.5, 2)
    assert sum(v[2] for v in got.values()) == batch_clean(spark, bucket).count()


@pytest.mark.parametrize("kind", ["load", "quality"])
def test_per_file_counts_once_per_file(spark, dirs, kind):
    bucket, checkpoint, output = dirs
    start, read, batch = {
        "load": (monitors.stream_load_counts, monitors.read_load_counts, file_load_counts),
        "quality": (monitors.stream_quality_counts, monitors.read_quality_counts, file_quality_counts),
    }[kind]
    land(bucket, "a.csv", FIRST, 1_000_000)
    run(start(spark, str(bucket), str(bucket), output, checkpoint))
    land(bucket, "b.csv", SECOND, 2_000_000)
    run(start(spark, str(bucket), str(bucket), output, checkpoint))
    run(start(spark, str(bucket), str(bucket), output, checkpoint))
    expected = batch(read_sales_csv(spark, str(bucket), key_root=str(bucket)))
    assert rows(read(spark, output)) == rows(expected.select(*read(spark, output).columns))


def test_new_files_from_redelivered_events(spark, workdir, dirs):
    _, checkpoint, output = dirs
    feed = workdir / "feed"
    # Storage notifications made up for the test: e1 is redelivered, b.csv is put twice.
    waves = [
        [("e1", datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 9, 1), "ObjectCreated:Put", "bk", "a.csv", 1, "01"),
         ("e2", datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 10, 1), "ObjectCreated:Put", "bk", "b.csv", 2, "02")],
        [("e1", datetime(2024, 1, 1, 9), datetime(2024, 1, 3, 9, 0), "ObjectCreated:Put", "bk", "a.csv", 1, "01"),
         ("e3", datetime(2024, 1, 2, 10), datetime(2024, 1, 2, 10, 1), "ObjectCreated:Put", "bk", "b.csv", 3, "03")],
    ]
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, UPLOAD_EVENT_SCHEMA).coalesce(1).write.parquet(str(feed / f"wave{i}"))
        run(notifications.stream_new_files_from_events(spark, str(feed / "*"), output, checkpoint))
    got = {r.object_key: (r.first_event_time, r.latest_event_time, r.puts, r.deliveries)
           for r in notifications.read_new_files(spark, output).collect()}
    assert got == {
        "a.csv": (datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 9), 1, 2),
        "b.csv": (datetime(2024, 1, 1, 10), datetime(2024, 1, 2, 10), 2, 2),
    }


def test_change_log_snapshots_keep_reads_bounded(spark, workdir):
    from pyspark.sql import types as T

    from tillroll.streaming.changelog import SNAPSHOTS, latest_snapshot, read_changes, read_latest, write_changes

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    path = str(workdir / "log")
    expected = {}
    # Five batches of changed keys, made up for the test.
    for batch_id in range(5):
        rows = [(f"k{batch_id % 3}", batch_id * 10), ("all", batch_id)]
        expected.update(dict(rows))
        write_changes(spark.createDataFrame(rows, schema), batch_id, path, schema, ["k"], snapshot_every=2)
    assert latest_snapshot(spark, path) == 4
    assert (workdir / "log" / SNAPSHOTS / "snapshot_id=2").is_dir()
    assert {r.k: r.v for r in read_latest(spark, path, schema, ["k"]).collect()} == expected
    assert read_changes(spark, path, schema).filter("batch_id < 4").count() == 0
    write_changes(spark.createDataFrame([("k9", 7)], schema), 5, path, schema, ["k"], snapshot_every=2)
    assert {r.k: r.v for r in read_latest(spark, path, schema, ["k"]).collect()} == {**expected, "k9": 7}
