"""Run a job from the command line.

    python -m lakelens list
    python -m lakelens run profile_columns /data/recruiting --param table=candidates --out /out/profile
    python -m lakelens run session_status /data/sessions --show 20

A job's result is written as Parquet to ``--out`` (a new folder) or shown.
Parameters are passed as ``--param name=value``; lists are comma-separated.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lakelens.plans import catalog, profiling, quality, recruiting, sessions, sources, streams, uploads

MODULES = [profiling, quality, catalog, recruiting, sessions, streams, uploads, sources]


def jobs() -> dict:
    """Every job ``(spark, folder, ...)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _value(fn, name: str, text: str):
    default = inspect.signature(fn).parameters[name].default
    if isinstance(default, list):
        return [t for t in text.split(",") if t]
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of <table>.parquet files")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--param", action="append", default=[], help="name=value")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    fn = available[args.job]
    params = {}
    for item in args.param:
        key, _, text = item.partition("=")
        params[key] = _value(fn, key, text)
    spark = SparkSession.builder.appName(f"lakelens-{args.job}").getOrCreate()
    result = fn(spark, args.folder, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
