"""tillroll: retail invoice-line analytics on Apache Spark.

The package cleans landed invoice-line CSV exports into a country-partitioned
Parquet sales table, checks that table against data-quality and business
rules, and computes the revenue, product, customer and market reports a sales
dashboard shows. Every job is a lazy Spark DataFrame plan; nothing is
collected to the driver except one-row counters.

Layout:

- ``tillroll.schema``: column names, declared schemas, null tokens, formats.
- ``tillroll.functions``: reusable column expressions (money, parsing, ranking).
- ``tillroll.sources``: CSV landing reader, sales-table writer and catalog.
- ``tillroll.operators``: DataFrame-to-DataFrame cleaning steps and reports.
- ``tillroll.plans``: multi-step jobs (full refresh, dashboards, reconciliation)
  and one entry function per report that reads a folder of tables.
- ``tillroll.streaming``: Structured Streaming loads and monitors.
"""

__version__ = "0.1.0"
