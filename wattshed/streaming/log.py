"""Persistent state for jobs that deduplicate or match arbitrarily late rows.

Without a watermark, Spark's state store would hold the entire feed on the executors and look rows up
one by one. An append-only Parquet table keeps the state in shared storage and is joined per batch.
It is partitioned by event day, so a batch lists and reads only the relevant partitions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.files import FileSystemClient
from wattshed.functions.times import DAY, floor_to
from wattshed.session import cached, empty_dataframe


def _day(micros: Column) -> Column:
    return (floor_to(micros, DAY) / DAY).cast("bigint")


class BatchLog:
    """A Parquet table with atomic, idempotent appends keyed by batch id.

    Rows become visible only once their write has a commit marker, which is published last. To look
    rows up by time, set `time_column` to the column holding the event time in microseconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: str,
        time_column: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._at = F.col(time_column) if time_column else F.lit(0)
        self._schema = StructType.fromDDL(f"{columns}, batch BIGINT")
        self._files = FileSystemClient(spark)

    def read(self) -> DataFrame:
        """Return all committed rows, with the id of the ``batch`` that added them."""
        return self._read_days(
            name.removeprefix("day=")
            for name in self._files.names(f"{self.folder}/data")
        )

    def read_around(self, df: DataFrame, margin: int = 0) -> DataFrame:
        """Return the logged rows within `margin` microseconds of any row in `df`. May include extra rows."""
        spans = (
            df.groupBy(_day(self._at))
            .agg(F.min(self._at) - margin, F.max(self._at) + margin)
            .dropna()
            .collect()
        )
        days = {
            day
            for _, earliest, latest in spans
            for day in range(earliest // DAY, latest // DAY + 1)
        }
        bounds = [bound for span in spans for bound in span[1:]] or [0]
        return self._read_days(days).where(self._at.between(min(bounds), max(bounds)))

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append the rows unless this batch is already committed, and return the batch as stored."""
        marker_dir = f"{self.folder}/batches/{batch_id}"
        if not self._files.names(marker_dir):
            write_id, observation = f"{batch_id}-{uuid.uuid4().hex}", Observation()
            output = df.withColumn("day", _day(self._at)).hint("rebalance", "day")
            output = output.withColumns(
                {"batch": F.lit(batch_id).cast("bigint"), "write": F.lit(write_id)}
            )
            output = output.observe(
                observation, F.to_json(F.collect_set("day")).alias("days")
            )
            output.write.mode("append").partitionBy("day", "write").parquet(
                f"{self.folder}/data"
            )
            self._files.publish_text(
                f"{marker_dir}/{write_id}", observation.get["days"]
            )
        write_id = self._files.names(marker_dir)[0]
        days = json.loads(self._files.read_text(f"{marker_dir}/{write_id}"))
        return self._read([f"day={day}/write={write_id}" for day in days]).drop("batch")

    def append_unseen(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Like `append`, but first drop rows with nulls and deduplicate within the batch and against the log."""
        with cached(df.distinct()) as distinct:
            new_rows = distinct.dropna().join(
                self.read_around(distinct), df.columns, "left_anti"
            )
            return self.append(batch_id, new_rows)

    def _read_days(self, days: Iterable[int | str]) -> DataFrame:
        partitions = [
            (day, name)
            for day in days
            for name in self._files.names(f"{self.folder}/data/day={day}")
        ]
        committed = set(filter(self._is_complete, {name for _, name in partitions}))
        return self._read(
            [f"day={day}/{name}" for day, name in partitions if name in committed]
        )

    def _is_complete(self, folder_name: str) -> bool:
        write_id = folder_name.removeprefix("write=")
        return self._files.exists(
            f"{self.folder}/batches/{write_id.partition('-')[0]}/{write_id}"
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(
            *(f"{self.folder}/data/{path}" for path in paths)
        )
