"""Materialize intermediate results as Parquet in the cluster's shared folder.

Materialized results survive executor loss, truncate lineage, and give the optimizer accurate size
statistics for choosing downstream join strategies.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from poolflow.errors import InvalidInputError
from poolflow.sources.storage import OwnFolder, Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_working_set: ContextVar[ExitStack | None] = ContextVar("working_set", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise InvalidInputError(
            f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="poolflow-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique output path under the shared folder for a single job run."""
    return f"{get_shared_folder(spark)}/poolflow/runs/{job}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Create a temporary folder under the shared folder, deleted on close or application exit."""
    folder = Storage(spark).new_folder(f"{get_shared_folder(spark)}/poolflow/scratch")
    folder.close_at_exit()
    if cleanup_stack := _working_set.get():
        cleanup_stack.callback(folder.close)
    return folder


def _write_and_read(rows: DataFrame, folder: OwnFolder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read it back. The result is valid until the application exits."""
    return _write_and_read(rows, new_scratch_folder(rows.sparkSession))


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` that computes `aggregates` during the first action on the result."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metric_exprs), observation


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute `aggregates` in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get


class IterationCheckpoint:
    """Checkpoints a DataFrame on each loop iteration, retaining only the latest result."""

    def __init__(self) -> None:
        self._folder: OwnFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous checkpoint, which must not be read again."""
        previous_folder, self._folder = self._folder, new_scratch_folder(
            rows.sparkSession
        )
        checkpoint_df = _write_and_read(rows, self._folder)
        if previous_folder:
            previous_folder.close()
        return checkpoint_df


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for a `with` block only, so long-running streams do not leak files."""
    with closing(new_scratch_folder(rows.sparkSession)) as folder:
        yield _write_and_read(rows, folder)


@contextmanager
def with_own_scratch(plan: Callable[[], DataFrame]) -> Iterator[DataFrame]:
    """Yield the result of `plan`, and delete everything it materialized when the block exits."""
    with ExitStack() as cleanup_stack:
        context = copy_context()
        context.run(_working_set.set, cleanup_stack)
        yield context.run(plan)
