"""Run one job from the command line.

    python -m cargolens JOB SOURCE_DIR [--show N] [--output PATH]

JOB is a job name such as ``otd_by_country`` or ``kpi_report`` (``--list``
prints them all); SOURCE_DIR is the folder holding shipment_lines.parquet,
shipment_feed.parquet and assistant_requests.parquet. The result is shown,
or written as Parquet to ``--output`` as a new snapshot.

    python -m cargolens load_raw_csv EXTRACT.csv --output SOURCE_DIR

loads the raw table of such a folder from a CSV extract with a header,
replacing an older one, and shows its row count and a few rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cargolens.jobs import JOBS
from cargolens.plans.build import load_check, load_raw_csv
from cargolens.sources.tables import write_snapshot


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cargolens", description="Run one shipment analytics job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("source_dir", nargs="?", help="folder of input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", help="write the result here as a new snapshot")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name:32s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job == "load_raw_csv" and args.source_dir and args.output:
        spark = SparkSession.builder.appName("cargolens-load_raw_csv").getOrCreate()
        load_check(load_raw_csv(spark, args.source_dir, args.output)).show(truncate=False)
        return 0
    if args.job not in JOBS or not args.source_dir:
        parser.error("give a known job name and the folder of input tables")

    spark = SparkSession.builder.appName(f"cargolens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source_dir)
    if args.output:
        print(write_snapshot(result, args.output))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
