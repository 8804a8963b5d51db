"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached on executors, so an executor failure
cannot lose or change them.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
CHECKPOINT_DIR_ENV_VAR = "AIRLEDGER_CHECKPOINT_DIR"

_LARGE_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 * 2**20)}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Directories created by ``materialize`` for the step running in this thread.
_step_folders: ContextVar[list[str] | None] = ContextVar("step_folders", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode, falls back to the ``AIRLEDGER_CHECKPOINT_DIR`` environment variable.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if not folder and context.master.partition("[")[0] == "local":
        folder = os.environ.get(CHECKPOINT_DIR_ENV_VAR)
    if not folder:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str, *, bulky: bool = False) -> DataFrame:
    """Evaluate ``rows`` once by writing them to a scratch Parquet directory and reading them back.

    Unlike a checkpoint, the result has size statistics and supports column pruning.

    Args:
        bulky: Whether rows contain large values, such as full texts. Uses stronger compression
            and small row groups to bound memory usage during writes and reads.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose)
    rows.write.options(**(_LARGE_WRITE_OPTIONS if bulky else {})).parquet(folder)
    if (scratch_folders := _step_folders.get()) is not None:
        scratch_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_step(
    spark: SparkSession,
    step: Callable[[], DataFrame],
    purpose: str,
    *,
    bulky: bool = False,
) -> DataFrame:
    """Materialize the result of ``step()``, then delete the step's intermediate files.

    This removes its shuffle files and the directories created by its ``materialize`` calls, so
    DataFrames materialized inside the step must not be read afterwards. Inputs are unaffected.
    """
    scratch_folders: list[str] = []
    with _shuffle_cleanup(spark):
        token = _step_folders.set(scratch_folders)
        try:
            df = step()
        finally:
            _step_folders.reset(token)
        result = materialize(df, purpose, bulky=bulky)
    for folder in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_folders):
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless explicitly configured.

    Otherwise the files remain until garbage collection, which may never run on a large heap.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
