"""I-Match fingerprints, with the randomised lexicons of Kolcz, Chowdhury and Alspector (2004).

The *lexicon* contains the terms within an inverse document frequency (IDF) band, which excludes common,
uninformative terms and rare terms that may be typos. A fingerprint is the hash of a text's sorted
distinct lexicon terms, followed by one such hash for each random subset of the lexicon.

Editing a text only changes the hashes of subsets that contain an affected term. Subset sizes range from
a half to a thousandth of the lexicon, so some hashes still match for both short and long texts, and the
number of matches estimates the similarity of two texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from wattshed.functions.values import ColumnOrName, as_column
from wattshed.llm.corpus import sanitize_text
from wattshed.llm.words import (
    ALPHANUMERIC,
    RaggedArray,
    sizes_to_offsets,
    mix64,
    hash_words,
)
from wattshed.llm.workers import batched_column, map_batches
from wattshed.operators.lookups import lookup
from wattshed.session import materialize_with_metric

# Keep terms with a document frequency between about 1 in 22,000 and 1 in 20. The minimum frequency caps
# the lexicon at 22,000 times the average distinct term count per document, regardless of corpus size.
IDF_BAND = (3.0, 10.0)
MOST_BROADCAST_TERMS = 4_000_000

# Each draw randomly splits the lexicon into disjoint subsets with 1/2, 1/4, ... of the terms.
DRAWS = 6
SUBSETS_PER_DRAW = 10

_TERM_BITS = 40


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame of ``term`` hashes, also broadcast as a sorted array when small enough."""

    terms: DataFrame
    shared: Broadcast | None = None


def _hash_terms(texts: pa.Array) -> RaggedArray:
    """Return the sorted distinct hashes of each text's lowercased alphanumeric tokens."""
    words, _ = hash_words(pc.utf8_lower(texts), ALPHANUMERIC)
    return RaggedArray(
        (words.values >> 64 - _TERM_BITS).view(np.int64), words.bounds
    ).distinct()


def build_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Lexicon:
    """Build a lexicon of the terms whose IDF, ``ln(total rows / rows with the term)``, is within `idf_band`.

    Every row's full text is counted, including duplicates. Null and empty texts count as rows with no terms.
    Other columns are ignored, and empty input produces an empty lexicon.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> list:
        return list(np.unique(_hash_terms(batch["text"]).values, return_counts=True))

    counts = map_batches(
        docs.select(sanitize_text()),
        count_doc_frequencies,
        "term BIGINT, holders BIGINT",
    )
    idf = counts.groupBy("term").agg(F.ln(docs.count() / F.sum("holders")).alias("idf"))
    in_band = idf.where(F.col("idf").between(*idf_band)).select("term")
    terms, term_count = materialize_with_metric(in_band, "lexicon", F.count("*"))
    if term_count > MOST_BROADCAST_TERMS:
        return Lexicon(terms)
    return Lexicon(
        terms,
        docs.sparkSession.sparkContext.broadcast(
            np.sort(terms.toArrow()["term"].to_numpy())
        ),
    )


def _hash_lists(terms: np.ndarray, offsets: np.ndarray) -> list[str]:
    buffer = terms.astype("<i8").tobytes()
    spans = pairwise((8 * offsets).tolist())
    return [
        xxh3_64_hexdigest(buffer[start:end]) if start < end else ""
        for start, end in spans
    ]


def _compute_fingerprints(texts: pa.Array, lexicon: np.ndarray) -> pa.Array:
    terms = _hash_terms(texts)
    distinct, inverse = np.unique(terms.values, return_inverse=True)
    in_lexicon = (
        np.searchsorted(lexicon, distinct, "right") > np.searchsorted(lexicon, distinct)
    )[inverse]
    terms = terms.where(in_lexicon)
    hashes = [[full_hash] for full_hash in _hash_lists(*terms)]
    base_slots = terms.owners * SUBSETS_PER_DRAW
    for draw in range(1, DRAWS + 1):
        random_bits = mix64(terms.values.view(np.uint64) + (draw << _TERM_BITS))
        subset_ids = np.bitwise_count(~random_bits & (random_bits - 1))
        is_assigned = subset_ids < SUBSETS_PER_DRAW
        slots = (base_slots + subset_ids)[is_assigned]
        offsets = sizes_to_offsets(
            np.bincount(slots, minlength=len(texts) * SUBSETS_PER_DRAW)
        )
        subset_hashes = _hash_lists(
            terms.values[is_assigned][np.argsort(slots, kind="stable")], offsets
        )
        for row, row_hashes in enumerate(hashes):
            row_hashes += subset_hashes[
                row * SUBSETS_PER_DRAW : (row + 1) * SUBSETS_PER_DRAW
            ]
    return pa.array(map(":".join, hashes), pa.string())


def add_fingerprints(
    df: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of each row's full text: colon-separated hashes, with an empty field per empty subset.

    The fingerprint depends only on the set of lexicon terms in the text, regardless of its size. Texts with no lexicon
    terms, including null and empty texts, share a colons-only fingerprint that carries no information, so do not treat
    them as duplicates. Ids are ignored, an existing `name` column is replaced, and empty input produces empty output.
    """
    spark, broadcast = df.sparkSession, lexicon.shared
    if broadcast is not None:
        return df.withColumn(
            name,
            batched_column(
                spark,
                lambda texts: _compute_fingerprints(texts, broadcast.value),
                "string",
                sanitize_text(text),
            ),
        )

    # The lexicon is too large to broadcast, so join against it and pass each text's matching terms to the UDF.
    def fingerprint_batch(texts: pa.Array, matched_terms: pa.ListArray) -> pa.Array:
        return _compute_fingerprints(
            texts, np.unique(matched_terms.flatten().to_numpy())
        )

    digest = F.unhex(F.sha2(sanitize_text(text), 256)).alias("digest")
    terms = batched_column(
        spark,
        lambda texts: _hash_terms(texts).to_arrow(),
        "array<bigint>",
        sanitize_text(text),
    )
    matched_terms = lookup(
        df.select(digest, F.explode_outer(terms).alias("term")),
        lexicon.terms,
        "term",
        "inner",
    )
    terms_by_digest = matched_terms.groupBy("digest").agg(
        F.collect_set("term").alias("known")
    )
    joined = lookup(
        df.select(F.struct("*").alias("row"), digest), terms_by_digest, "digest"
    )
    fingerprint = batched_column(
        spark, fingerprint_batch, "string", sanitize_text(f"row.{text}"), F.col("known")
    )
    other_columns = (
        F.col("row")[column].alias(column)
        for column in df.columns
        if column.lower() != name.lower()
    )
    return joined.select(*other_columns, fingerprint.alias(name))


def estimate_jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

    At similarity ``j``, a draw is expected to have ``-log2(1 - j)`` matching non-empty subsets. Identical fingerprints
    score 1, even with no terms. A fingerprint with no terms scores 0 against any other. Null input returns null.
    """
    matches = F.zip_with(
        F.split(left, ":"), F.split(right, ":"), lambda x, y: (x == y) & (x != "")
    )
    estimate = 1 - F.pow(
        2, -F.array_size(F.filter(matches, lambda is_match: is_match)) / DRAWS
    )
    return F.when(as_column(left) == as_column(right), 1.0).otherwise(estimate)
