"""Run a job from the command line.

    python -m playtally refresh_marts /data/game
    python -m playtally dau_dashboard /data/game --show 20
    python -m playtally top_spenders /data/game --output /data/reports/top_spenders

Uses the active Spark configuration (``spark-submit`` settings, or a local
session when run directly).  ``--output`` writes the result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from playtally import jobs


# Functions of the jobs module that take (spark, data_dir) but are helpers.
HELPERS = {"events_and_users", "output_root", "store_for", "publish"}


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and name not in HELPERS
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    runnable = available_jobs()
    parser = argparse.ArgumentParser(prog="playtally", description="Run a playtally job.")
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("data_dir", help="folder holding game_events.parquet and the other input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"playtally-{args.job}").getOrCreate()
    result = runnable[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
