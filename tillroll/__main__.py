"""Command line: ``python -m tillroll <command>``.

Commands:

- ``refresh LANDING TARGET``: full refresh of the sales table from the exports
  under LANDING; prints lines read and kept.
- ``report NAME TABLES_DIR [--out PATH]``: run one report over a folder of
  tables; shows the first rows, or writes all of them as Parquet to PATH.
- ``reports``: list the report names.
"""

from __future__ import annotations

import argparse
import inspect

from tillroll.plans import jobs, refresh
from tillroll.session import build_session


def report_names() -> list[str]:
    return sorted(
        name
        for name, value in vars(jobs).items()
        if inspect.isfunction(value) and not name.startswith("_") and value.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll")
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("refresh", help="replace the sales table from landed exports")
    load.add_argument("landing")
    load.add_argument("target")
    load.add_argument("--multiline", action="store_true")
    one = commands.add_parser("report", help="run one report over a folder of tables")
    one.add_argument("name", choices=report_names())
    one.add_argument("tables_dir")
    one.add_argument("--out")
    commands.add_parser("reports", help="list report names")
    args = parser.parse_args(argv)

    if args.command == "reports":
        print("\n".join(report_names()))
        return
    spark = build_session()
    if args.command == "refresh":
        refresh.run_sales_etl(spark, args.landing, args.target, multiline=args.multiline).show()
    else:
        result = getattr(jobs, args.name)(spark, args.tables_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
