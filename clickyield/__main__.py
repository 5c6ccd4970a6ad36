"""Run one clickyield job from the command line.

    python -m clickyield partner_performance /data/marketing
    python -m clickyield ingest_click_log /data/marketing --target /shared/warehouse
    python -m clickyield period_overall_kpis /shared/warehouse --start 2026-03-01 --end 2026-03-31 --verticals Tech Home
    spark-submit --master yarn clickyield/__main__.py overall_kpis hdfs:///data/marketing

The job reads the tables under DATA_FOLDER: `<table>.parquet`, or a warehouse that
another job stored with --target.  Without --output the first rows are printed;
with it the full result is written as parquet to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from clickyield.plans import jobs
from clickyield.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Job name -> function, for every batch and streaming job."""
    found = {}
    for module in (jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


# Options that some jobs take, under the names of their parameters.
OPTIONS = {
    "target": {"help": "folder of the warehouse or click table that the job stores into"},
    "batch": {"help": "name of the merged batch; a batch is merged once"},
    "work": {"help": "folder where a stream keeps its progress and output"},
    "start": {"help": "first day of the period, e.g. 2026-02-01"},
    "end": {"help": "last day of the period"},
    "verticals": {"nargs": "*", "help": "verticals to report"},
}


def main(argv: list[str] | None = None) -> int:
    """Parses the command line, runs the job, prints or writes its result."""
    runnable = available_jobs()
    parser = argparse.ArgumentParser(prog="clickyield", description="Run a clickyield job.")
    parser.add_argument("job", choices=sorted(runnable), metavar="JOB", help="job name, e.g. partner_performance")
    parser.add_argument("data_folder", help="folder holding the source tables as <table>.parquet")
    parser.add_argument("--output", help="write the result here as parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    for name, about in OPTIONS.items():
        parser.add_argument(f"--{name}", **about)
    args = parser.parse_args(argv)
    given = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    unknown = given.keys() - inspect.signature(runnable[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no --{', --'.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"clickyield-{args.job}").getOrCreate()
    result = runnable[args.job](spark, args.data_folder, **given)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
