"""Exact deduplication within and across runs, backed by a persistent digest index."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.files import FileSystemClient
from wattshed.llm.corpus import (
    ROW_KEY,
    checksum,
    doc_id,
    filter_kept_documents,
    text_hash,
    sanitize_text,
)
from wattshed.operators.lookups import lookup
from wattshed.session import materialize, materialize_with_metric, new_scratch_path


def text_digest() -> Column:
    """Return the SHA-256 digest of the UTF-8 text, with ASCII lowercasing as the only normalization."""
    text = sanitize_text()
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.unhex(F.sha2(lowercased, 256))


class DigestIndex:
    """An index of all ingested text digests, stored as Parquet files bucketed and sorted by digest.

    Each batch is repartitioned to match the buckets and sort-merge joined, so the index is never shuffled.
    All state lives in the index folder, so any session can open it. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        """Open or create the index in `folder`, which defaults to a new scratch path.

        `buckets` only applies when the index is created, and defaults to the session's shuffle partition count.
        """
        self.spark = spark
        self.folder = (folder or new_scratch_path(spark, "digest-index")).rstrip("/")
        fs = FileSystemClient(spark)
        layout_path = f"{self.folder}/layout.json"
        if not fs.exists(layout_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            fs.make_folder(f"{self.folder}/digests")
            fs.publish_text(layout_path, json.dumps({"buckets": buckets}))
        self.buckets = json.loads(fs.read_text(layout_path))["buckets"]

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the index as a table, since Spark only reads bucketing metadata from the catalog."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = (
            FileSystemClient(self.spark)
            .qualified(f"{self.folder}/digests")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def entries(self) -> DataFrame:
        """Return each ``digest`` with its retained document's id (``keep_id``) and the ``batch`` that added it."""
        with self._table() as table_name:
            return self.spark.table(table_name)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def _append(self, entries: DataFrame) -> None:
        with self._table() as table_name:
            entries.select("digest", "keep_id", "batch").write.insertInto(table_name)

    def _claim(self, batch_id: str, batch_checksum: str) -> None:
        fs = FileSystemClient(self.spark)
        path = f"{self.folder}/batches/{hashlib.sha256(batch_id.encode()).hexdigest()}"
        if not fs.exists(path):
            fs.publish_text(path, batch_checksum)
        if fs.read_text(path) != batch_checksum:
            raise ValueError(
                f"the batch {batch_id!r} was added to {self.folder} with other rows"
            )

    def add(self, docs: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Append new digests to the index and map each input row to the document retained for its text.

        Texts are duplicates if their `text_digest` matches. For a new text, one row with the highest id is retained,
        with null ids ranked last. For an already indexed text, the retained document does not change.

        `batch_id` defaults to a checksum of the ids and texts. Reusing it with different rows raises `ValueError`.
        The operation is idempotent: re-adding a batch returns the same result and completes an interrupted append,
        so retries lose no data. Null text is treated as empty, long texts are hashed in full, other columns are
        ignored, and an empty batch adds no digests.

        Returns one row per input row: `ROW_KEY`, ``digest``, ``keep_id``, ``kept`` (true for one of the text's rows
        with that id), ``is_new`` (whether this batch first added the text) and ``group_size`` (the text's row count
        in this batch).
        """
        row_id = F.monotonically_increasing_id().alias("row")
        rows = docs.select(doc_id(), text_hash(), text_digest().alias("digest"), row_id)
        rows, batch_checksum = materialize_with_metric(
            rows, "digests", checksum("doc_id", "digest")
        )
        self._claim(batch_id := batch_id or batch_checksum, batch_checksum)
        groups = rows.groupBy("digest").agg(
            F.max(F.struct("doc_id", "row")).alias("best"),
            F.count("*").alias("group_size"),
        )
        groups = materialize(groups, "digest-groups")
        self._append(
            self.unseen(groups).withColumns(
                {"keep_id": F.col("best.doc_id"), "batch": F.lit(batch_id)}
            )
        )
        resolved = groups.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest"
        )
        resolved = resolved.withColumn("is_new", F.col("batch") == batch_id).drop(
            "batch"
        )
        resolved, has_existing = materialize_with_metric(
            resolved, "digest-verdicts", F.bool_or(~F.col("is_new"))
        )

        kept_row = F.when(F.col("is_new"), F.col("best.row"))
        if has_existing:
            existing = lookup(
                rows, resolved.where("NOT is_new"), "digest", "inner"
            ).where("doc_id <=> keep_id")
            resolved = lookup(
                resolved,
                existing.groupBy("digest").agg(F.max("row").alias("returned")),
                "digest",
            )
            kept_row = F.coalesce(kept_row, "returned")
        return lookup(rows, resolved, "digest", "inner").select(
            *ROW_KEY,
            "digest",
            "keep_id",
            F.col("row").eqNullSafe(kept_row).alias("kept"),
            "is_new",
            "group_size",
        )

    def compact_to(self, folder: str, buckets: int | None = None) -> DigestIndex:
        """Compact the per-batch files into a copy with one sorted file per bucket, leaving this index unchanged."""
        compacted = DigestIndex(self.spark, folder, buckets or self.buckets)
        compacted._append(compacted.unseen(self.entries()))
        return compacted


def drop_exact_duplicates(
    docs: DataFrame, index_folder: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Deduplicate with `DigestIndex.add`, dropping texts indexed by other batches and preserving all columns."""
    dedup_results = DigestIndex(docs.sparkSession, index_folder).add(docs, batch_id)
    return filter_kept_documents(
        docs, dedup_results.withColumn("kept", F.col("kept") & F.col("is_new"))
    )
