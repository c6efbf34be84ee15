"""Spark session helpers: recommended settings, scratch space, caching and concurrent actions."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.files import FileSystemClient
from wattshed.functions.values import quoted

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A warehouse run consists of many short queries, so planning and codegen overhead adds up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

MOST_BROADCAST_BYTES = 64 << 20

_BYTES_PER_ROW = 64
_ADAPTIVE_CACHE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SETTINGS_LOCK = threading.Lock()
_SHORT_LIVED: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "short_lived_scratch"
)


def build_session(
    name: str = "wattshed",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Externally created sessions also work."""
    builder = SparkSession.builder.appName(name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@functools.cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wattshed-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str, lasting: bool = False) -> str:
    """A path for a new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder that lasts as
    long as the process. A `lasting` folder isn't removed by `short_lived_scratch`.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_scratch_dir().name
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    if not lasting:
        _SHORT_LIVED.get([]).append((spark, path))
    return path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete only the scratch directories created by this block and its `with_thread_context` actions."""
    token = _SHORT_LIVED.set(created_paths := [])
    try:
        yield
    finally:
        _SHORT_LIVED.reset(token)
        for spark, path in created_paths:
            FileSystemClient(spark).remove(path)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate the lineage of `rows` by writing a scratch table, which survives executor loss."""
    return write_and_read(rows, new_scratch_path(rows.sparkSession, purpose))


def _write_with_metric(
    rows: DataFrame, path: str, metric: Column
) -> tuple[DataFrame, object]:
    observation = Observation()
    materialized_df = write_and_read(
        rows.observe(observation, metric.alias("measure")), path
    )
    return materialized_df, observation.get["measure"]


def materialize_with_metric(
    rows: DataFrame, purpose: str, metric: Column
) -> tuple[DataFrame, object]:
    """Materialize `rows` and compute an aggregate metric during the same write."""
    return _write_with_metric(
        rows, new_scratch_path(rows.sparkSession, purpose), metric
    )


class IterationMaterializer:
    """Materializes each iteration's result, deleting the previous scratch table once the next is written."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folder: str | None = None

    def store(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, object]:
        """Like `materialize_with_metric`, but invalidates the DataFrame returned by the previous call."""
        previous_path, self._folder = self._folder, new_scratch_path(
            rows.sparkSession, self._purpose
        )
        result = _write_with_metric(rows, self._folder, metric)
        if previous_path:
            FileSystemClient(rows.sparkSession).remove(previous_path)
        return result


def materialize_for_join(
    rows: DataFrame, purpose: str, extra_bytes: Column | int = 0
) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if the size estimated during the write is small enough.

    Larger tables use a shuffle join, with the same result. Each row is estimated as a few numeric
    columns plus `extra_bytes`. The hint avoids shuffling the wide side of the join, which Spark would
    otherwise start doing before it knows the size of this side.
    """
    size_metric = F.sum((F.lit(extra_bytes) + _BYTES_PER_ROW).cast("bigint"))
    materialized_df, estimated_bytes = materialize_with_metric(
        rows, purpose, size_metric
    )
    return (
        F.broadcast(materialized_df)
        if (estimated_bytes or 0) <= MOST_BROADCAST_BYTES
        else materialized_df
    )


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `max_rows` rows fit the broadcast threshold. Assumes a few numeric columns per row."""
    return (
        F.broadcast(rows) if max_rows * _BYTES_PER_ROW <= MOST_BROADCAST_BYTES else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed from lineage.

    By default a cached plan keeps all its shuffle partitions, however few rows it has. Adaptive
    partition coalescing is enabled temporarily while this one is planned.
    """
    conf = rows.sparkSession.conf
    with _SETTINGS_LOCK:
        previous_value = conf.get(_ADAPTIVE_CACHE)
        conf.set(_ADAPTIVE_CACHE, "true")
        try:
            rows.persist()
        finally:
            conf.set(_ADAPTIVE_CACHE, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate the joins and unions that use it."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def with_thread_context(spark: SparkSession, action: Callable) -> Callable:
    """Wrap `action` for a single call in another thread, inheriting this thread's job group and scratch scope."""
    return functools.partial(
        copy_context().run, inheritable_thread_target(spark)(action)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, wait for all, and return their results or raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(with_thread_context(spark, action)) for action in actions
        ]
    return [future.result() for future in futures]
