"""Helpers to run Python on bounded text slices in Spark tasks and to materialize results."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from planfold.functions.columns import ColumnOrName
from planfold.storage import Location, output_folder, write_through

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 * 1024 * 1024

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_prepared_contexts: WeakSet = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip in shared storage, once per SparkContext.

    Also sets a small Arrow batch size unless the session already configures one. Several copies of
    each batch are held off-heap, where executors have little memory to spare.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_file = Location(spark, f"{output_folder(spark, None)}.zip")
        zip_file.create(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_file.path)
        _prepared_contexts.add(spark.sparkContext)


def to_valid_utf8(column: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size is at most `limit` plus one row."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split texts into slices of about `SLICE_BYTES`.

    Counting 65 extra bytes per row keeps each slice under 2**16 rows.
    """
    return slice_by_size(pc.binary_length(texts).to_numpy().astype(np.int64) + 65)


def map_texts(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array | np.ndarray | list],
    returns: str,
    column: ColumnOrName = "text",
) -> Column:
    """Apply `compute` to each slice of a text column in an Arrow UDF with return type `returns`."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    @F.arrow_udf(returns)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts):
                yield pa.array(compute(texts[rows]), arrow_type)
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for every filter on its result.
    return map_slices.asNondeterministic()(to_valid_utf8(column))


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage, read it back and clean up its shuffle files.

    The shuffle files are never needed again, even after executor loss, but by default they stay on
    executor disks until garbage collection. Aggregates are also materialized before being joined
    back to their source rows, since Spark can only split skewed join keys after that.
    """
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_through(frame)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def row_key(id_column: str, *content_columns: ColumnOrName) -> Column:
    """Build an (ID, content hash) key that distinguishes rows with duplicate or null IDs."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*content_columns).alias("content")
    )
