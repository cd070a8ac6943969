"""Command line: run one job over a folder of tables.

    python -m linecut list
    python -m linecut run count_state_customers --tables /data/feed
    python -m linecut text /data/landing/*.txt --layout standard --where state=NY --count
    python -m linecut text /data/landing --layout standard --load   # again after a stop: every line once
    python -m linecut run malformed_lines --tables /data/feed --output /data/reports/malformed --format parquet

Without ``--output`` the first rows are shown; with it the whole result is
written (Parquet or headerless exact-round-trip CSV). Spark settings come from
the usual places (``spark-submit --conf``, ``spark-defaults.conf``); jobs that
write intermediate files use ``spark.checkpoint.dir``. Loads take their database from
the environment (``CUSTOMER_DB_URL``, ``_USER``, ``_PASSWORD``, ``_DRIVER``). ``--load`` needs
PostgreSQL or SQLite (``sqlite:PATH``); ``--append`` works with any JDBC database.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecut.layout import PRESETS
from linecut.plans import (
    batches,
    checks,
    customers,
    deliveries,
    exports,
    generation,
    history,
    inference,
    lines,
    loads,
    monitoring,
    redeliveries,
    streams,
    target,
)
from linecut.plans.text_files import load_text_files, text_file_report
from linecut.sinks.bulk import loader_from_env
from linecut.sinks.jdbc import JdbcTarget, jdbc_append
from linecut.sources.fixed_width import read_fixed_width


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that needs only a session and the folder of the tables."""
    modules = [customers, lines, deliveries, inference, target, batches, exports, generation, streams, checks, history, monitoring, redeliveries, loads]
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return dict(sorted(found.items()))


def text_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """What the ``text`` command shows or writes: parsed records, their count or a report per file."""
    layout = PRESETS[args.layout]
    if args.report:
        return text_file_report(spark, args.paths, layout)
    if args.load:
        loader = loader_from_env(layout.names)
        loader.create_table()
        return load_text_files(spark, args.paths, layout, loader, args.run)
    records = read_fixed_width(spark, args.paths, layout)
    for condition in args.where:
        field, value = condition.split("=", 1)
        records = records.where(F.col(field) == F.lit(value))
    if args.append:
        jdbc_append(records, JdbcTarget.from_env(), max_connections=8)
    return records.agg(F.count(F.lit(1)).alias("records")) if args.count or args.append else records


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linecut", description="Run a fixed-width customer-file job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
    text = sub.add_parser("text", help="parse customer text files")
    text.add_argument("paths", nargs="+", help="text files or folders of them")
    text.add_argument("--layout", choices=sorted(PRESETS), default="standard")
    text.add_argument("--where", action="append", default=[], metavar="FIELD=VALUE", help="keep records with this value")
    text.add_argument("--count", action="store_true", help="only count the records")
    text.add_argument("--load", action="store_true", help="load every line into the database table once, in batches; a stopped load can be started again")
    text.add_argument("--run", default="text files", help="name of the load; under another name the same files are loaded again")
    text.add_argument("--append", action="store_true", help="append the records to the database table, each time anew")
    text.add_argument("--report", action="store_true", help="size, records and NY customers of each file")
    for command in (run, text):
        command.add_argument("--output", help="write the whole result here instead of showing rows")
        command.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        command.add_argument("--show", type=int, default=20, help="rows to show when not writing")
        command.add_argument("--master", help="Spark master, when not given by spark-submit")
        command.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:36s} {summary}")
        return 0
    if args.command == "run" and args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m linecut list'")

    builder = SparkSession.builder.appName(f"linecut {args.job if args.command == 'run' else 'text'}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables) if args.command == "run" else text_records(spark, args)
    if args.output:
        mode = "overwrite" if args.overwrite else "errorifexists"
        if args.format == "csv":
            from linecut.sinks.csv import write_csv

            write_csv(result, args.output, mode=mode)
        else:
            result.write.mode(mode).parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
