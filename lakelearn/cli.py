"""Command-line interface to run a job and show or save its result."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from lakelearn.catalog import JOBS, Job, writes_tables
from lakelearn.session import build_session
from lakelearn.sources.folders import Folder
from lakelearn.sources.stored import VersionedTable
from lakelearn.sources.workspace import releases_scratch


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job named on the command line, defaulting to the first in ``jobs``."""
    options = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lakelearn").setLevel(logging.INFO)
    _run(jobs[options.job], build_session(options.master), options)


@releases_scratch
def _run(job: Job, spark: SparkSession, options: argparse.Namespace) -> None:
    if writes_tables(job):
        result = job(spark, options.data, options.output)
    else:
        result = job(spark, options.data)
    if options.result:
        result = VersionedTable(Folder(spark, options.result)).replace(result)
    result.show()


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name:<29}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="lakelearn",
        description="Run a machine learning job on Spark tables and show its first rows.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    default = next(iter(jobs))
    parser.add_argument(
        "job",
        nargs="?",
        default=default,
        choices=jobs,
        metavar="job",
        help="default: %(default)s",
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output",
        help="the folder for the job's own tables; give the same one again to resume",
    )
    parser.add_argument(
        "--result", help="store the whole result as a table in this folder"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    return parser
