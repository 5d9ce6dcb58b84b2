"""Notification deduplication and reconciliation on hand-built events."""

from datetime import datetime

from tillroll.operators.uploads import landing_file_reconciliation, upload_event_dedup
from tillroll.schema import UPLOAD_EVENT_SCHEMA

# Storage notifications made up for the test: e1 is delivered twice, key b.csv put twice.
EVENTS = [
    ("e1", datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 9, 0, 5), "ObjectCreated:Put", "bk", "a.csv", 10, "01"),
    ("e1", datetime(2024, 1, 1, 9), datetime(2024, 1, 2, 9, 0, 0), "ObjectCreated:Put", "bk", "a.csv", 10, "01"),
    ("e2", datetime(2024, 1, 3, 9), datetime(2024, 1, 3, 9, 0, 1), "ObjectCreated:Put", "bk", "b.csv", 20, "02"),
    ("e3", datetime(2024, 1, 4, 9), datetime(2024, 1, 4, 9, 0, 1), "ObjectCreated:Put", "bk", "b.csv", 25, "03"),
    ("e4", datetime(2024, 1, 5, 9), datetime(2024, 1, 5, 9, 0, 1), "ObjectCreated:Put", "bk", "empty.csv", 87, "04"),
]


def test_dedup_keeps_first_delivery(spark):
    events = spark.createDataFrame(EVENTS, UPLOAD_EVENT_SCHEMA)
    rows = {r.event_id: r for r in upload_event_dedup(events).collect()}
    assert set(rows) == {"e1", "e2", "e3", "e4"}
    assert rows["e1"].deliveries == 2 and rows["e1"].first_received_at == datetime(2024, 1, 1, 9, 0, 5)


def test_reconciliation_flags_both_sides(spark):
    events = spark.createDataFrame(EVENTS, UPLOAD_EVENT_SCHEMA)
    lines = spark.createDataFrame([("a.csv",), ("a.csv",), ("b.csv",), ("lost.csv",)], "source_file string")
    rows = {r.object_key: (r.events, r.lines, r.status) for r in landing_file_reconciliation(events, lines).collect()}
    assert rows == {
        "a.csv": (1, 2, "ok"),
        "b.csv": (2, 1, "ok"),
        "empty.csv": (1, 0, "no_lines"),
        "lost.csv": (0, 1, "no_event"),
    }
