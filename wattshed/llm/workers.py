"""Run Python functions on executors over Arrow batches bounded by byte size rather than row count."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wattshed
from wattshed.files import FileSystemClient
from wattshed.session import new_scratch_path

SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SUPPLIED = weakref.WeakSet()
_SUPPLYING = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors, and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(SLICE_BYTES // 2))
    with _SUPPLYING:
        if spark.sparkContext not in _SUPPLIED:
            spark.sparkContext.addPyFile(_zip_library(spark))
            _SUPPLIED.add(spark.sparkContext)


def _zip_library(spark: SparkSession) -> str:
    """Zip the package and return the archive path.

    The file must persist for the whole session, because executors added later also fetch it.
    """
    package_dir = Path(wattshed.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library', lasting=True)}.zip"
    FileSystemClient(spark).publish_bytes(path, buffer.getvalue())
    return path


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively split a batch until each slice fits in `SLICE_BYTES` or has a single row."""
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        yield from _slice_batch(batch.slice(0, batch.num_rows // 2))
        yield from _slice_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through `compute`, which yields zero or more column lists matching `schema`."""
    prepare_workers(df.sparkSession)
    output_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice for batch in batches for batch_slice in _slice_batch(batch)
        )
        return (
            pa.record_batch(columns, schema=output_schema)
            for columns in compute(slices)
        )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, compute: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Map each batch to equal-length columns matching `schema`. The row count may differ from the input."""
    return map_partitions(df, lambda batches: map(compute, batches), schema)


def map_rows(
    df: DataFrame, compute: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through the `compute` generator as tuples, preserving their order."""
    prepare_workers(df.sparkSession)
    output_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice for batch in batches for batch_slice in _slice_batch(batch)
        )
        buffer, buffered_bytes = [], 0
        for row in compute(
            row
            for batch_slice in slices
            for row in zip(*(column.to_pylist() for column in batch_slice))
        ):
            buffer.append(row)
            buffered_bytes += sum(
                8 + (len(value) if isinstance(value, (str, bytes, list)) else 0)
                for value in row
            )
            if buffered_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=output_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def batched_column(
    spark: SparkSession, compute: Callable[..., pa.Array], kind: str, *inputs: Column
) -> Column:
    """Apply `compute` to `inputs` as an Arrow UDF with return type `kind`. Other columns stay in the JVM."""
    prepare_workers(spark)

    def process_batch(*arrays):
        batch = pa.record_batch(
            list(arrays), names=[str(index) for index in range(len(arrays))]
        )
        return pa.concat_arrays(
            [compute(*batch_slice.columns) for batch_slice in _slice_batch(batch)]
        )

    return F.arrow_udf(process_batch, kind)(*inputs)
