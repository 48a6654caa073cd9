"""Helpers for running vectorized text UDFs in the executors' Python workers."""

import ctypes
import io
import sys
import threading
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import poolflow
from poolflow.llm.documents import text_or_empty
from poolflow.session import set_default_conf
from poolflow.sources.scratch import get_shared_folder
from poolflow.sources.storage import Storage

LIBRARY_ARCHIVE = "poolflow.zip"
# Several copies of each Arrow batch are held off-heap, so stay below Spark's 64 MB default.
BATCH_BYTES = 4 * 2**20
# Vectorized code uses tens of bytes per input byte, so batches are sliced to about this size.
SLICE_BYTES = 2**20
# Each vectored read thread retains an off-heap buffer the size of a row group's text column.
VECTORED_READS_KEY = "parquet.hadoop.vectored.io.enabled"

_ship_lock = threading.Lock()


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the workers, unless it was already submitted as an archive."""
    package_dir = Path(poolflow.__file__).parent
    with _ship_lock:
        is_shipped = any(
            path.endswith(LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles
        )
        if is_shipped or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        # Keep the archive until exit, because executors that start later also fetch it.
        storage = Storage(spark)
        folder = storage.new_folder(f"{get_shared_folder(spark)}/poolflow/code")
        folder.close_at_exit()
        storage.create_file(f"{folder.path}/{LIBRARY_ARCHIVE}", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{LIBRARY_ARCHIVE}")


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library and limit off-heap usage to leave memory for the Python workers.

    Uses small Arrow batches and disables vectored reads, unless the session overrides them.
    """
    set_default_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    set_default_conf(
        spark,
        VECTORED_READS_KEY,
        spark.conf.get(f"spark.hadoop.{VECTORED_READS_KEY}", "false"),
    )
    _ship_library(spark)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of about `size` bytes each, without splitting any text."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array | list],
    result_ddl: str,
    *extra_columns: Column,
) -> Column:
    """Apply `func` to arrays of texts as an Arrow UDF with return type `result_ddl`.

    Null texts are passed as empty strings. `extra_columns` are passed as additional arrays.
    """
    prepare_workers(spark)
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0])
        )
        results = pa.concat_arrays([pa.array(chunk, arrow_type) for chunk in chunks])
        release_memory()
        return results

    return arrow_udf(process_batch, result_type)(text_or_empty(), *extra_columns)


def build_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )


def build_list_array(
    parent_indices: np.ndarray, list_count: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group `values` into `list_count` lists by `parent_indices`, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(list_count + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, pa.array(values))
