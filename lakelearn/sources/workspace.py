"""The shared folder, named by ``spark.checkpoint.dir``, for intermediate tables and default outputs.

An intermediate table is removed once the step that made it has no more use for it, and at the latest
when the application ends. Nothing else is ever removed: only folders that ``materialize`` named and
wrote in this very process.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from lakelearn.jvm import hadoop_path
from lakelearn.sources.folders import Folder

logger = logging.getLogger(__name__)

# Scratch tables owned by the innermost running step, keyed by unique name.
_step_tables: ContextVar[dict[str, Folder]] = ContextVar("step_tables")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table in the shared workspace and read it back.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column pruning
    and are planned using the table's actual size.
    """
    spark, name = df.sparkSession, uuid.uuid4().hex
    table = _get_application_folder(spark) / "scratch" / name
    df.write.parquet(table.path)
    file_system, path = hadoop_path(spark, table.path)
    file_system.deleteOnExit(path)
    _step_tables.get({})[name] = table
    return spark.read.schema(df.schema).parquet(table.path)


def releases_scratch(
    step: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    """Decorate ``step`` to delete its scratch tables on return, except those that its result reads.

    Ownership of the remaining tables passes to the calling step.
    """

    @wraps(step)
    def wrapper(*args, **kwargs):
        created_tables: dict[str, Folder] = {}
        token = _step_tables.set(created_tables)
        try:
            result = step(*args, **kwargs)
        finally:
            _step_tables.reset(token)
        referenced_names = (
            {file.split("/")[-2] for file in result.inputFiles()}
            if created_tables and result is not None
            else set()
        )
        for name, table in created_tables.items():
            if name in referenced_names:
                _step_tables.get({})[name] = table
            else:
                file_system, path = hadoop_path(table.spark, table.path)
                file_system.cancelDeleteOnExit(path)
                file_system.delete(path, True)
        return result

    return wrapper


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Folder:
    """Return the job's output folder: ``output_dir`` if given, otherwise a new folder for this run."""
    if output_dir is not None:
        return Folder(spark, str(output_dir))
    folder = _get_application_folder(spark) / f"{job_name}-{uuid.uuid4().hex[:12]}"
    logger.info(
        "%s was given no output folder, and starts afresh in %s", job_name, folder.path
    )
    return folder


def _get_application_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakelearn-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root) / f"lakelearn-{sc.applicationId}"
