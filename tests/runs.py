"""Job results for the shared test data directories, computed once per test session."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakelearn.catalog import JOBS, Job, writes_tables


class Runs:
    """Cache job results by data directory. With ``ahead``, the first request for a directory runs all jobs concurrently,
    since one job on small tables leaves most cores idle. A job's error is raised only in tests that request its result.
    """

    def __init__(self, spark: SparkSession, output_root: Path, ahead: bool):
        self._spark = spark
        self._folder = output_root
        self._ahead = ahead
        self._results: dict[tuple[Job, str], Future] = {}

    def result(self, job: Job, data_dir: str) -> DataFrame:
        if (job, data_dir) not in self._results:
            self._run_all(JOBS.values() if self._ahead else [job], data_dir)
        return self._results[job, data_dir].result()

    def output_dir(self, job: Job, data_dir: str) -> Path:
        return self._folder / Path(data_dir).name / job.__name__

    def _run_all(self, jobs: Iterable[Job], data_dir: str) -> None:
        with ThreadPoolExecutor(6) as pool:
            self._results |= {
                (job, data_dir): pool.submit(self._run, job, data_dir) for job in jobs
            }

    def _run(self, job: Job, data_dir: str) -> DataFrame:
        output_args = [self.output_dir(job, data_dir)] if writes_tables(job) else []
        result = job(self._spark.newSession(), data_dir, *output_args)
        return self._spark.createDataFrame(result.toArrow(), result.schema)
