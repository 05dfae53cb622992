"""Run one job from the command line and store its result as parquet.

    python -m ticketflow triage_pass /data/tickets /out/actions

The Spark session comes from ``spark-submit`` or the environment; set ``spark.checkpoint.dir`` to
a shared folder for jobs that store intermediate tables. ``--root`` names the folder in which a job that
builds on its earlier calls keeps its state.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ticketflow import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "utc_session"
    }


def main(argv: list[str] | None = None) -> None:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="ticketflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("folder", help="folder holding the input tables as {name}.parquet")
    parser.add_argument("output", help="where to write the result (parquet, overwritten)")
    parser.add_argument("--root", help="folder that keeps the job's state from call to call")
    args = parser.parse_args(argv)
    if args.root and "root" not in inspect.signature(table[args.job]).parameters:
        parser.error(f"{args.job} keeps no state")
    spark = SparkSession.builder.appName(f"ticketflow-{args.job}").getOrCreate()
    table[args.job](spark, args.folder, **({"root": args.root} if args.root else {})).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
