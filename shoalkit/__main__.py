"""Run a job from the command line: ``python -m shoalkit JOB DATA_DIR --out OUT_DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from shoalkit.jobs import Job, all_jobs
from shoalkit.runtime import log
from shoalkit.sources.workspace import Workspace

SESSION_SETTINGS = {
    "spark.ui.enabled": False,
    # Capturing the Python call site of every column operator takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def _build_parser(program: str, jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog=program,
        description="Run one job and show the first rows of its result.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder that holds the input tables"
    )
    parser.add_argument(
        "--out",
        metavar="OUT_DIR",
        help="folder for the result and the job's other outputs",
    )
    parser.add_argument(
        "--table",
        help="CSV or Parquet table in DATA_DIR, for a job that can work on any table",
    )
    parser.add_argument(
        "--model", help="name of a saved model, for a job that uses a single one"
    )
    return parser


def run_command(
    program: str, jobs: Mapping[str, Job], argv: Sequence[str] | None = None
) -> None:
    """Run the job named in ``argv`` and show its result, also writing it to the output directory if one is given."""
    parser = _build_parser(program, jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: vars(args)[name] for name in ("table", "model") if vars(args)[name]
    }
    for name in job_kwargs.keys() - job_params:
        parser.error(f"{args.job} takes no --{name}")
    if "out_dir" in job_params:
        job_kwargs["out_dir"] = args.out

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"shoalkit {args.job}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    result = job(spark, args.data_dir, **job_kwargs)
    if args.out:
        result = Workspace(spark, args.out).write_table(f"{args.job}_result", result)
    result.show()


def main(argv: Sequence[str] | None = None) -> None:
    run_command("shoalkit", all_jobs(), argv)


if __name__ == "__main__":
    main()
