"""Run one query over a folder of grid tables and write its result.

    spark-submit -m gridwise QUERY DATA_DIR OUT [--format parquet|csv]
    python -m gridwise QUERY DATA_DIR --explain
    python -m gridwise --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from gridwise.plans import queries
from gridwise.streaming import readings_stream


def available() -> dict:
    found = {}
    for module in (queries, readings_stream):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridwise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan instead of running the query")
    args = parser.parse_args(argv)
    runnable = available()
    if args.list or not args.query:
        print("\n".join(sorted(runnable)))
        return
    if args.query not in runnable or not args.data_dir or not (args.out or args.explain):
        parser.error("give a known QUERY, DATA_DIR and OUT (or --explain)")
    spark = SparkSession.builder.appName(f"gridwise-{args.query}").getOrCreate()
    df = runnable[args.query](spark, args.data_dir)
    if args.explain:
        df.explain("formatted")
        return
    # Never replace what is already at OUT: the caller chooses a fresh path.
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
