"""Command-line interface for running built-in jobs."""

from __future__ import annotations

import argparse
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from bipush.jobs import Job


def run_job(
    program: str, description: str, jobs: Mapping[str, Job], argv: Sequence[str] | None
) -> None:
    """Run the job named in ``argv`` and show or save its result."""
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog=program,
        description=description,
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of Parquet tables"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="store the result instead of showing it"
    )
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"{program} {args.job}")
    for key, _, value in (pair.partition("=") for pair in args.conf):
        builder = builder.config(key, value)
    result_df = jobs[args.job](builder.getOrCreate(), args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()
