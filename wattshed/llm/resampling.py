"""Importance resampling of documents to match a target corpus (Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's *weight* is the mean log probability
ratio of the two models over its n-grams. The Gumbel top-k trick then samples without replacement, with
probability proportional to the exponential of the weight. Logarithms are stored as integer thousandths, so
sums are order-independent. The noise is derived from the id, so partitioning and retries don't affect the sample.

The texts are scanned twice, to count features and to compute weights, and are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.corpus import doc_id, filter_kept_documents, text_hash, sanitize_text
from wattshed.llm.crc import prefix_crcs, substring_crcs
from wattshed.llm.words import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    extract_terms,
)
from wattshed.llm.workers import map_batches, map_partitions
from wattshed.operators.numbering import find_cut_points, number_rows
from wattshed.session import run_concurrently, materialize_with_metric

# One value per bucket is collected and broadcast, so this caps both at 32 MB.
MAX_BUCKETS = 1 << 22

_SCALE = 1000
_ID_BITS = 32


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets space-joined n-grams of 1 to `longest` words by their CRC-32.

    Words are split on ASCII punctuation, control characters and whitespace. Only A to Z are lower-cased.
    """

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"longest must be positive, and buckets between 1 and {MAX_BUCKETS}"
            )

    def of(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield the bucket ids of each text's unigrams, then its bigrams, and so on, from a single scan."""
        term_bytes, lengths = extract_terms(texts)
        ends = lengths.values.cumsum()
        running_crcs = prefix_crcs(np.insert(term_bytes, ends, ord(" ")))
        ends += np.arange(len(ends))
        starts = ends - lengths.values
        for offset in range(self.longest):
            counts = np.maximum(lengths.sizes - offset, 0)
            first_terms = concat_ranges(lengths.bounds[:-1], counts)
            crcs = substring_crcs(
                running_crcs, starts[first_terms], ends[first_terms + offset]
            )
            yield RaggedArray(crcs % self.buckets, sizes_to_offsets(counts))


def count_features(
    docs: DataFrame, features: HashedNgrams = HashedNgrams()
) -> np.ndarray:
    """Count n-grams per bucket over the full texts. Null texts contribute nothing, and duplicate rows are counted."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for buckets in features.of(batch["text"]):
                counts += np.bincount(buckets.values, minlength=features.buckets)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_partitions(
        docs.select(sanitize_text()), count_partition, "bucket BIGINT, count BIGINT"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def bucket_log_ratios(raw_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-raw log probability ratio in thousandths, with add-one smoothing."""
    raw_total = float(raw_counts.sum() + len(raw_counts))
    target_total = float(target_counts.sum() + len(target_counts))
    ratios = (target_counts + 1) * raw_total / ((raw_counts + 1) * target_total)
    return np.array(
        [math.floor(_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def importance_weights(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_features`` and ``weight`` per row, including duplicates.

    The weight is the mean of `bucket_log_ratios` over all of a text's n-grams, rounded down, or 0 if the text is
    null or has no words. A `target` with no words is treated as a uniform distribution. Other columns are ignored.
    """
    spark = docs.sparkSession
    counts = run_concurrently(
        spark,
        lambda: count_features(docs, features),
        lambda: count_features(target, features),
    )
    log_ratios = spark.sparkContext.broadcast(bucket_log_ratios(*counts))

    def compute_weights(batch: pa.RecordBatch) -> list:
        sizes, total = [], 0
        for buckets in features.of(batch["text"]):
            sizes.append(buckets.sizes)
            total += np.diff(
                sizes_to_offsets(log_ratios.value.take(buckets.values))[buckets.bounds]
            )
        return [
            batch["doc_id"],
            batch["text_hash"],
            sizes[0],
            sum(sizes),
            total // np.maximum(sum(sizes), 1),
        ]

    schema = "doc_id BIGINT, text_hash BIGINT, n_words BIGINT, n_features BIGINT, weight BIGINT"
    return map_batches(
        docs.select(doc_id(), text_hash(), sanitize_text()), compute_weights, schema
    )


def _gumbel_noise(seed: int) -> Column:
    row_key = F.coalesce(
        F.col("doc_id").cast("string"),
        F.concat(F.lit("#"), F.col("text_hash").cast("string")),
    )
    bits = F.conv(
        F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), row_key), 256), 1, 8), 16, 10
    ).cast("double")
    return F.floor(-_SCALE * F.ln(-F.ln((bits + 0.5) / 2**32)))


def _sampling_sort_key(min_id: int, max_id: int) -> Column:
    """Build an integer sort key (score descending, id ascending) so tied scores can span range partitions."""
    shift = max(0, (max_id - min_id).bit_length() + 2 - _ID_BITS)
    coarse_id = F.shiftright("doc_id", shift) - F.lit(min_id >> shift).cast("bigint")
    return F.coalesce(coarse_id, F.lit(2**_ID_BITS - 1)) - F.col("score") * 2**_ID_BITS


def sample_by_weight(
    weights: DataFrame, share: float = 0.25, min_words: int = 20, seed: int = 7
) -> DataFrame:
    """Add a noisy ``score`` and a 1-based ``rank`` (null if not sampled) to the output of `importance_weights`.

    Samples the top-scoring fraction `share` of rows with at least `min_words` words, rounding the count down.
    Ties are broken by ascending id, nulls last. Rows with a null id derive their noise from the text hash.
    Duplicate rows get the same score but distinct ranks. Each task sorts at most one range of the ranking.
    Empty input returns an empty DataFrame.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    is_eligible = F.col("n_words") >= min_words
    stats = F.struct(F.count_if(is_eligible), F.min("doc_id"), F.max("doc_id"))
    scored = weights.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    scored, (n_eligible, min_id, max_id) = materialize_with_metric(
        scored, "importance", stats
    )
    eligible = scored.where(is_eligible).withColumn(
        "order", _sampling_sort_key(min_id or 0, max_id or 0)
    )
    cut_points = find_cut_points(eligible, "order", n_eligible)
    ranked = number_rows(
        eligible, ["order", "doc_id", "text_hash"], "rank", cuts=cut_points
    ).drop("order")
    sample_size = math.floor(Fraction(str(share)) * n_eligible)
    ranked = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return ranked.unionByName(scored.where(~is_eligible), allowMissingColumns=True)


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Sample documents similar to the `target` corpus using `sample_by_weight`, preserving all columns."""
    ranked = sample_by_weight(
        importance_weights(docs, target, features), share, min_words, seed
    )
    return filter_kept_documents(
        docs, ranked.withColumn("kept", F.col("rank").isNotNull())
    )
