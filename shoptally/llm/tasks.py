"""Run NumPy code in Spark tasks on size-limited Arrow batches.

A *kernel* takes a batch and returns a mapping from result column to values.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptally.llm.arrays import bounded_slices, changes
from shoptally.sources.files import Folder
from shoptally.workspace import new_temp_path

Columns = Mapping[str, Sequence]
Kernel = Callable[..., Columns]

# Small enough for a kernel's arrays to fit in the CPU cache.
BATCH_BYTES = 256 * 1024
_BYTES_PER_ROW = 64

_PACKAGE_SHIPPING_LOCK = Lock()
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def apply_kernel(
    kernel: Kernel,
    input_columns: Sequence[Column],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Return a struct column computed by a kernel that takes one list per input column."""
    arrow_schema = _prepare(SparkSession.active(), schema)

    def run(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        results = [
            _to_batch(
                kernel(*(column.to_pylist() for column in chunk.columns)), arrow_schema
            )
            for chunk in _split_batches_by_size([batch], batch_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    return arrow_udf(run, schema)(*input_columns)


def map_batches(
    rows: DataFrame, kernel: Kernel, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply a kernel to each record batch. The kernel may return any number of rows."""
    arrow_schema = _prepare(rows.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_batch(kernel(chunk), arrow_schema)
            for chunk in _split_batches_by_size(batches, batch_bytes)
        )

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    kernel: Kernel,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but rows with the same integer ``key`` are contiguous in one batch.

    Small groups share a batch, avoiding the per-group call overhead of ``applyInArrow``. The caller
    must limit the size of each group.
    """
    arrow_schema = _prepare(rows.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = rebatch_by_group(batches, key, batch_bytes)
        return (_to_batch(kernel(chunk), arrow_schema) for chunk in chunks)

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input at group boundaries into chunks of ``batch_bytes`` or a single group."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        group_starts = np.flatnonzero(changes(batch[key].to_numpy()))
        bounds = np.append(group_starts, len(batch))
        chunks = [
            batch[bounds[groups.start] : bounds[groups.stop]]
            for groups in bounded_slices(
                np.add.reduceat(_row_bytes(batch), group_starts), batch_bytes
            )
        ]
        yield from chunks[:-1]
        carryover = chunks[-1:]
    yield from carryover


def _split_batches_by_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows] for rows in bounded_slices(_row_bytes(batch), batch_bytes)
        )


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), _BYTES_PER_ROW)
    for column in batch.columns:
        if column.type in (
            pa.binary(),
            pa.large_binary(),
            pa.string(),
            pa.large_string(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def _prepare(spark: SparkSession, schema: str) -> pa.Schema:
    distribute_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers so they do not need it installed."""
    context = spark.sparkContext
    with _PACKAGE_SHIPPING_LOCK:
        if context not in _CONTEXTS_WITH_PACKAGE:
            folder = Folder(spark, new_temp_path(spark, "code"))
            filename = f"library-{uuid4().hex}.zip"
            folder.write_bytes(filename, _zipped_package())
            context.addPyFile(f"{folder}/{filename}")
            _CONTEXTS_WITH_PACKAGE.add(context)


def _zipped_package() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = BytesIO()
    with ZipFile(buffer, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
