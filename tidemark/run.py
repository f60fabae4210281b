"""Run one job over a folder of tables and write its result.

    spark-submit --py-files tidemark.zip tidemark/run.py volume_ratio /data/warehouse /data/out/volume_ratio
    python -m tidemark.run --list

A job is any public function of the ``tidemark.plans`` modules that takes
``(spark, tables_dir)``.  The result is written once, in Parquet unless
``--format`` says otherwise, and an existing output folder is never
overwritten.  Stateful jobs keep their work under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import calendar, feed_quality, intraday, market, messages, reports, streams

PLAN_MODULES = (market, calendar, messages, streams, feed_quality, intraday, reports)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def run(spark: SparkSession, job: str, tables_dir: str, out_dir: str, fmt: str = "parquet") -> None:
    """Compute ``job`` over ``tables_dir`` and write it to ``out_dir``."""
    known = jobs()
    if job not in known:
        raise KeyError(f"unknown job {job!r}; known jobs: {', '.join(known)}")
    known[job](spark, tables_dir).write.mode("errorifexists").format(fmt).save(out_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark.run", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, as listed by --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out_dir", nargs="?", help="folder to write the result to; must not exist")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, orc, ...)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in jobs().items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("give a job, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    run(spark, args.job, args.tables_dir, args.out_dir, args.format)


if __name__ == "__main__":
    main()
