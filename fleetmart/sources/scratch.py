"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fleetmart.errors import ParameterError
from fleetmart.session import session_settings
from fleetmart.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Computes a DataFrame once and returns a DataFrame backed by the written files.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ParameterError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_root = Path(tempfile.mkdtemp(prefix="fleetmart-")).as_uri()
    fs, hadoop_path = files.locate(spark, temp_root)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_root)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared root. It is deleted when the application exits."""
    path = f"{get_shared_root(spark)}/fleetmart-{purpose}-{uuid4().hex}"
    fs, hadoop_path = files.locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def store(
    rows: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage to compute it once and truncate its lineage.

    Unlike a cache, the Parquet table survives executor loss without recomputation, supports column
    pruning for each reader, and gives the optimizer accurate size statistics.
    """
    return store(
        rows,
        f"{create_scratch_folder(rows.sparkSession, 'table')}/rows",
        *partition_by,
        compression=compression,
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `Materializer` whose tables are deleted on exit. Shuffle files are cleaned up eagerly.

    Any result needed after the block must be written elsewhere before the block exits.
    """
    folder = create_scratch_folder(spark, "work")
    try:
        with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield lambda rows: store(rows, f"{folder}/{uuid4().hex}")
    finally:
        fs, hadoop_path = files.locate(spark, folder)
        fs.delete(hadoop_path, True)
