"""Utilities for shared scratch storage and concurrent job submission.

Intermediate results are written to the directory set by ``spark.checkpoint.dir``. It is accessible
to all executors, so the results survive executor loss.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from matchlake.sources import storage

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
ROW_GROUP_BYTES = 128 * 2**20


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a subdirectory of the SQL warehouse."""
    sc = spark.sparkContext
    work_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not work_dir:
        work_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/matchlake-work"
        )
        if work_dir.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    return work_dir.rstrip("/")


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path in shared storage."""
    return out_dir or f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"


class ScratchTable:
    """A temporary Parquet table in a uniquely named directory, in shared storage or ``beside`` a path."""

    def __init__(
        self,
        frame: DataFrame,
        spark: SparkSession | None = None,
        beside: str | None = None,
    ):
        spark = spark or frame.sparkSession
        prefix = f"{beside}." if beside else f"{shared_folder(spark)}/"
        self.path = f"{prefix}scratch-{uuid.uuid4().hex}"
        frame.write.mode("errorifexists").parquet(self.path)
        self.rows = spark.read.schema(frame.schema).parquet(self.path)
        self._file_system, self._own_folder = storage.get_filesystem_and_path(
            spark, self.path
        )

    def discard(self) -> None:
        """Delete the table's directory."""
        self._file_system.delete(self._own_folder, True)

    def discard_at_exit(self) -> None:
        """Mark the table's directory for deletion on application exit."""
        self._file_system.deleteOnExit(self._own_folder)


@contextmanager
def stored_meanwhile(
    frame: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of a ``with`` block, reading it back through ``spark``."""
    table = ScratchTable(frame, spark)
    try:
        yield table.rows
    finally:
        table.discard()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a table in shared storage that is deleted on application exit.

    Unlike a checkpoint, the table supports column pruning and has size statistics, which Spark uses
    to choose downstream join strategies.
    """
    table = ScratchTable(frame)
    table.discard_at_exit()
    return table.rows


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def spread(frame: DataFrame) -> DataFrame:
    """Repartition if the input is a few small files, so expensive per-row work uses all cores."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(frame) < parallelism * ROW_GROUP_BYTES
        and len(frame.inputFiles()) < parallelism
    ):
        return frame.repartition(parallelism)
    return frame


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
