"""Run one analysis from the command line.

    python -m crashlens <analysis> <tables_dir> [--out PATH] [--format parquet|csv|json]
    python -m crashlens full_report <CSV files> --out PATH [--format csv|json]
    python -m crashlens take_delivery <CSV files> --out STORE
    python -m crashlens load_crash_tables <CSV files> --out STORE
    python -m crashlens --list

CSV files are given as a folder that holds ``<table>.csv`` for every table, or
as one ``<table>=PATH`` each, where PATH may be a pattern.

Without ``--out`` the answer is printed (analyses return small frames);
with it the answer is written to PATH.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from crashlens import jobs
from crashlens import model
from crashlens.plans import delivery, operations, report, storage
from crashlens.sources.sinks import CSV_OPTIONS

#: Jobs that read CSV files and store what they make: the tables they need and what runs them.
STORING = {
    "full_report": (model.REPORT_TABLES, report.full_report),
    "take_delivery": (model.REPORT_TABLES, delivery.take_delivery),
    "load_crash_tables": (list(model.SCHEMAS), storage.load_crash_tables),
}


def available() -> dict:
    """Analyses and table operations runnable as ``(spark, tables_dir)``."""
    out = {}
    for module in (operations, jobs):
        out.update({name: fn for name, fn in inspect.getmembers(module, inspect.isfunction)
                    if not name.startswith("_") and fn.__module__ == module.__name__})
    return out


def csv_paths(inputs: list[str], tables: list[str]) -> dict[str, str]:
    """The path of each table's CSV input."""
    if len(inputs) == 1 and "=" not in inputs[0]:
        return {name: f"{inputs[0].rstrip('/')}/{name}.csv" for name in tables}
    named = dict(x.split("=", 1) if "=" in x else (x, "") for x in inputs)
    wrong = [name for name in named if name not in tables or not named[name]] + [name for name in tables if name not in named]
    if wrong:
        raise ValueError(f"give one <table>=PATH for each of {', '.join(tables)}; check {', '.join(wrong)}")
    return named


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crashlens", description="Run a crash analysis on Spark.")
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("inputs", nargs="*", help="folder holding <table>.parquet extracts, or CSV files as <table>=PATH")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=50)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    analyses = available()
    if args.list or not args.analysis:
        print("\n".join(sorted([*analyses, *STORING])))
        return
    if args.analysis not in analyses and args.analysis not in STORING:
        parser.error(f"unknown analysis {args.analysis!r}; use --list")
    if not args.inputs or (args.analysis in analyses and len(args.inputs) > 1):
        parser.error("give the folder that holds the tables")
    spark = SparkSession.builder.appName(f"crashlens-{args.analysis}").getOrCreate()
    if args.analysis in STORING:
        if not args.out:
            parser.error(f"{args.analysis} needs --out")
        tables, run = STORING[args.analysis]
        paths = csv_paths(args.inputs, tables)
        options = {"file_format": "json" if args.format == "json" else "csv"} if run is report.full_report else {}
        run(spark, paths, args.out, **options).show(args.rows, truncate=False)
        return
    df = analyses[args.analysis](spark, args.inputs[0])
    if args.out:
        df.write.mode("errorifexists").format(args.format).options(**CSV_OPTIONS).save(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
