"""Bin packing of tokenized documents into training sequences, splitting only documents that exceed the capacity.

Pieces of equal length are interchangeable, so packing is planned from the corpus-wide length histogram,
which has at most `capacity` entries. Each piece is then assigned to a sequence by its rank among pieces
of the same length. The result is as dense as packing all pieces on a single machine.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, VariantType

from wattshed.functions.values import quoted
from wattshed.llm.corpus import doc_id, sanitize_text
from wattshed.llm.token_ids import load_encoder
from wattshed.llm.workers import map_batches
from wattshed.session import materialize

SEQUENCE_CAPACITY = 2048


class Placement(NamedTuple):
    """Bin assignment for pieces of one length with ranks in ``[first_rank, end_rank)``, `per_bin` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class _BinGroup(NamedTuple):
    """Consecutive bins (sequences) with the same layout, each with `gap` tokens of free space."""

    gap: int
    first: int
    count: int


class _PackingPlan:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts, self.capacity = counts, capacity
        self.left = dict(counts)
        self.placements: list[Placement] = []
        self._by_gap: list[_BinGroup] = []
        self._opened = 0

    def _open(self, count: int) -> _BinGroup:
        self._opened += count
        return _BinGroup(self.capacity, self._opened - count, count)

    def _put(self, bins: _BinGroup, length: int, per_bin: int = 1) -> _BinGroup:
        rank = self.counts[length] - self.left[length]
        n_pieces = bins.count * per_bin
        self.placements.append(
            Placement(
                length,
                rank,
                rank + n_pieces,
                bins.first,
                per_bin,
                self.capacity - bins.gap,
            )
        )
        self.left[length] -= n_pieces
        return bins._replace(gap=bins.gap - per_bin * length)

    def match(self, lengths: list[int]) -> None:
        """Greedily pair the longest piece with the longest other piece that fits. `lengths` must be ascending."""
        while lengths:
            longest = lengths[-1]
            n_candidates = len(lengths) - (self.left[longest] == 1)
            n_fitting = bisect_right(lengths, self.capacity - longest, hi=n_candidates)
            pair = (
                [longest, *lengths[n_fitting - 1 : n_fitting]]
                if n_fitting
                else [longest]
            )
            bins = self._open(
                min(self.left[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                bins = self._put(bins, length)
                if not self.left[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._by_gap, bins)

    def best_fit(self, length: int) -> None:
        """Assign each piece of the given length to the fullest bin it fits in, opening new bins as needed."""
        while self.left[length]:
            index = bisect_left(self._by_gap, (length,))
            if index < len(self._by_gap):
                bins = self._by_gap.pop(index)
            else:
                bins = self._open(
                    max(1, self.left[length] // (self.capacity // length))
                )
            per_bin = min(bins.gap // length, self.left[length])
            n_filled = min(bins.count, self.left[length] // per_bin)
            insort(
                self._by_gap, self._put(bins._replace(count=n_filled), length, per_bin)
            )
            if n_filled < bins.count:
                insort(
                    self._by_gap,
                    _BinGroup(bins.gap, bins.first + n_filled, bins.count - n_filled),
                )


def plan_sequences(
    counts: Mapping[int, int], capacity: int = SEQUENCE_CAPACITY
) -> list[Placement]:
    """Build a packing plan from a histogram of piece lengths.

    At most two pieces longer than a third of the capacity fit in a sequence, so these are paired by greedy
    matching. The rest are packed using best-fit decreasing. Each length creates only a few bin groups, so the
    plan size is bounded by the capacity, regardless of the counts.
    """
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan = _PackingPlan(counts, capacity)
    plan.match(
        sorted(
            length
            for length, count in counts.items()
            if count and 3 * length > capacity
        )
    )
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan.placements


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    The first piece holds the remainder and all others are full, so long text is never truncated. Empty or null
    text yields only the EOS token. Every row is processed, including duplicates and rows with a null id. Other
    columns are ignored. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32).

    With `special_as_text`, special tokens in the text are encoded as plain text and can't be mistaken for EOS.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    eos = np.array([eos_id], np.uint32)

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        encode = load_encoder(tokenizer_json.value, special_as_text)
        pieces = []
        for document_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"].to_pylist()
        ):
            ids = np.concatenate([encode(text), eos], dtype="<u4")
            for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
                start = max(0, end - capacity)
                pieces.append(
                    (
                        document_id,
                        piece_index,
                        start,
                        end - start,
                        ids[start:end].tobytes(),
                    )
                )
        return list(zip(*pieces))

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_batches(docs.select(doc_id(), sanitize_text()), tokenize_batch, schema)


def _to_hashable_column(field: StructField) -> Column:
    """Return scalar columns unchanged and serialize others to JSON, since Spark can't hash maps or variants."""
    column = F.col(quoted(field.name))
    is_scalar = isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    )
    return column if is_scalar else F.to_json(F.struct(column))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``. Both are zero-based, with no gaps.

    Pieces of the same length are ranked within hash buckets, and only the bucket counts are combined, so this
    scales to skewed lengths. Ties are broken by row hash, and duplicate rows are placed separately. All other
    columns pass through regardless of name or type. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = pieces.select(
        F.struct("*").alias("row"),
        F.col("length").cast("bigint").alias("length"),
        F.xxhash64(*map(_to_hashable_column, pieces.schema)).alias("order"),
    )
    bucketed = materialize(
        bucketed.withColumn("slice", F.pmod("order", F.lit(n_buckets))), "pieces"
    )
    bucket_counts = materialize(
        bucketed.groupBy("length", "slice").count(), "piece-counts"
    )
    placements = plan_sequences(
        dict(bucket_counts.groupBy("length").sum("count").collect()), capacity
    )
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = spark.createDataFrame(pa.table(dict(zip(Placement._fields, columns))))

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("order")) - 1
    )
    offsets = bucket_counts.select("length", "slice", bucket_offset.alias("earlier"))
    ranked = bucketed.join(offsets, ["length", "slice"]).withColumn(
        "rank", F.col("earlier") + local_rank
    )
    assigned = ranked.join(F.broadcast(plan), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return assigned.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        F.expr("first_bin + (rank - first_rank) DIV per_bin").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % per_bin * length").alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.

    ``doc_ids`` and ``offsets`` have one entry per piece. Null document ids and duplicate pieces are preserved.
    Other columns are ignored. Empty input produces empty output.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
