"""Run one job over a folder of tables from the command line.

    python -m shelfwise list
    python -m shelfwise <job> <tables-folder> [--set NAME=VALUE ...] [--out PATH] [--format parquet|csv] [--show N]

``--set`` passes an argument of the job, such as ``--set query=dune``. Without ``--out`` the first rows are printed. The session comes from
``SparkSession.builder`` (so ``spark-submit`` settings apply); a plain
``python -m`` run gets a local session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shelfwise.plans import discovery, exports, interest, preparation, streams, training
from shelfwise.sources.csv import write_csv

MODULES = (preparation, discovery, training, interest, exports, streams)


def jobs() -> dict:
    """Every job of the form ``job(spark, folder, ...) -> DataFrame`` in the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the <table>.parquet files")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an argument of the job")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error("give a job name from 'list' and a tables folder")
    options = _job_options(registry[args.job], args.set, parser)
    builder = SparkSession.builder.appName(f"shelfwise-{args.job}")
    spark = builder.getOrCreate() if SparkSession.getActiveSession() else _default(builder)
    result = registry[args.job](spark, args.folder, **options)
    if args.out and args.format == "csv":
        write_csv(result, args.out)
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def _job_options(job, given: list[str], parser: argparse.ArgumentParser) -> dict:
    """``NAME=VALUE`` texts as arguments of ``job``, numbers where the job takes numbers."""
    options, known = {}, inspect.signature(job).parameters
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in list(known)[2:]:
            parser.error(f"{text!r} does not set an argument of the job; it takes {', '.join(list(known)[2:]) or 'none'}")
        kind = str(known[name].annotation)
        options[name] = int(value) if kind.startswith("int") else float(value) if kind.startswith("float") else value
    return options


def _default(builder: SparkSession.Builder) -> SparkSession:
    from pyspark import SparkConf

    if SparkConf().contains("spark.master"):
        return builder.getOrCreate()
    from shelfwise.session import local_session

    return local_session()


if __name__ == "__main__":
    sys.exit(main())
