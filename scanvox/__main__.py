"""Run one job from the command line and write its result.

    python -m scanvox <job> <tables-folder> <output> [--format parquet|json|csv]

``job`` is the name of a function in ``scanvox.plans`` (for example
``voxel_means`` or ``reason_counts``); the result is written to ``output``,
replacing what was there.  Use ``python -m scanvox --list`` to see the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from scanvox.plans import lookups, messages, ply, publish, scan_points, streams, surveys

MODULES = (scan_points, messages, lookups, publish, ply, streams, surveys)


def jobs() -> dict:
    """Public plan functions of ``(spark, folder)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "folder"]
            if takes_tables and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m scanvox", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables and args.output) or args.job not in available:
        parser.error("give a known job, a tables folder and an output path (see --list)")
    spark = SparkSession.builder.appName(f"scanvox {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    elif args.format == "json":
        writer.json(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
