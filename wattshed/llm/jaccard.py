"""Near-duplicate clustering using an exact, trie-based Jaccard similarity join on word n-grams.

1. Prune documents that have too many unique shingles to match any other document.
2. Deduplicate the remaining shingle sets. Order shingles globally by ascending frequency, and
   collapse shingles that occur in exactly the same sets into one weighted token.
3. Partition the sets into size-bounded tries by shared prefix tokens, and self-join within each trie.
4. Probe the other tries that contain one of a set's prefix tokens, unless the set is already connected
   to every set with that token in the trie. Similar sets always share a prefix token.

A few representative sets probe first. This connects the tries of a large near-duplicate cluster, so its
other members need not be shuffled to them and the cost is linear rather than quadratic in cluster size.

Templated pages share individual tokens with many dissimilar pages. When a hot token would cause many
probes, sets must also share the next token, and so on; see `wattshed.llm.signatures`.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.corpus import (
    ROW_KEY,
    doc_id,
    filter_kept_documents,
    text_hash,
    sanitize_text,
)
from wattshed.llm.set_trie import OrderedSet, SetTrie
from wattshed.llm.signatures import (
    PREFIX_TYPE,
    refine_hot_signatures,
    build_prefix_signatures,
)
from wattshed.llm.words import RaggedArray, shingles, hash_words
from wattshed.llm.workers import map_batches
from wattshed.operators.graphs import connected_components
from wattshed.operators.lookups import lookup
from wattshed.session import materialize, materialize_for_join

# Approximate number of tokens per trie, and of probe tokens per task. Does not affect results.
TRIE_TOKENS = 100_000

# Fixed processing overhead per set, measured in tokens.
_SET_COST = 250
_SCREENING_MARGIN = Fraction(3, 2)
_SIZE_FILTER = "reach >= least_size AND size <= most_reach"


def jaccard_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Cluster documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words forms one
    shingle; null texts and texts with no words never match. Long texts are not truncated.
    Shingles are compared by 64-bit hash. Other columns are ignored, and empty input produces empty output.

    Returns one row per input row, including duplicates and rows with null ids: `ROW_KEY`, ``n_shingles``,
    ``component_id`` (the lowest id in the connected component, or null if all are null) and ``kept`` (true for
    one row with that id per component). `count_links` adds ``n_links``, the number of other rows each row
    matches. Counting cannot skip any probes, so its cost grows with the number of distinct near-duplicate pairs.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(doc_id(), sanitize_text())
    flagged = texts.join(
        _find_candidate_ids(texts, width, min_jaccard), "doc_id", "left"
    ).select(
        "doc_id",
        text_hash(),
        "text",
        F.coalesce("suspect", F.col("doc_id").isNull()).alias("suspect"),
    )
    schema = "doc_id BIGINT, text_hash BIGINT, n_shingles BIGINT, digest BINARY, shingles ARRAY<BIGINT>"
    summaries = map_batches(
        flagged, partial(_summarize_shingle_sets, width=width), schema
    )
    rows = materialize(
        summaries.withColumn("row", F.monotonically_increasing_id()), "shingles"
    )

    candidates = rows.where(F.col("digest").isNotNull())
    sets = candidates.groupBy("digest").agg(
        F.min("row").alias("set_id"), F.count("*").alias("copies")
    )
    sets = materialize_for_join(sets, "sets", 16)
    ordered = _build_ordered_sets(
        candidates.join(sets.select("set_id"), F.col("row") == F.col("set_id")),
        min_jaccard,
    )
    indexed = ordered.join(_assign_tries(ordered), "set_id")
    members = lookup(
        lookup(candidates.drop("shingles"), sets, "digest", "inner"),
        _label_components(indexed, min_jaccard),
        "set_id",
    )
    if count_links:
        members = lookup(
            members,
            _count_similar(indexed.join(sets.drop("digest"), "set_id"), min_jaccard),
            "set_id",
        )
    members = members.withColumn("label", F.coalesce("label", "set_id"))
    canonical = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias(
        "first"
    )
    grouped = lookup(
        members, members.groupBy("label").agg(canonical), "label", "inner"
    ).selectExpr(
        *ROW_KEY,
        "n_shingles",
        "first.doc_id AS component_id",
        "first.row = row AS kept",
        *(["coalesce(similar, 0) + copies - 1 AS n_links"] if count_links else []),
    )
    singleton_cols = {
        "component_id": F.col("doc_id"),
        "kept": F.lit(True),
        "n_links": F.lit(0),
    }
    return grouped.union(
        rows.where(F.col("digest").isNull())
        .withColumns(singleton_cols)
        .select(grouped.columns)
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each `jaccard_groups` cluster, preserving all columns."""
    return filter_kept_documents(docs, jaccard_groups(docs, width, threshold))


def _build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    words, _ = hash_words(pc.ascii_lower(texts))
    return shingles(words, width).distinct()


def _find_candidate_ids(
    texts: DataFrame, width: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the ids of all documents that may have a near duplicate.

    A matching set must share at least `min_jaccard` of its shingles, which limits how many can be unique to it.
    Counting document frequencies over part of the hash range is enough to prove that a set exceeds this limit.
    If the sample misses too many unique shingles by chance, the false positive only adds work to the join.
    """
    max_hash = int(
        min(1, _SCREENING_MARGIN * (1 - min_jaccard) + Fraction(1, 100)) * (2**64 - 1)
    )

    def sample_shingles(batch: pa.RecordBatch) -> list:
        sets = _build_shingle_sets(batch["text"], width)
        max_unique = (
            sets.sizes
            * (min_jaccard.denominator - min_jaccard.numerator)
            // min_jaccard.denominator
        )
        return [
            batch["doc_id"],
            max_unique,
            sets.where(sets.values <= max_hash).to_arrow(),
        ]

    sampled = map_batches(
        texts, sample_shingles, "doc_id BIGINT, spare BIGINT, shingles ARRAY<BIGINT>"
    )
    unique_shingles = (
        sampled.select("doc_id", "spare", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("spare").alias("spare"),
            F.count("*").alias("holders"),
        )
        .where("holders = 1")
    )
    by_doc = (
        unique_shingles.select("doc_id", "spare")
        .union(texts.select("doc_id", F.lit(None)))
        .groupBy("doc_id")
    )
    # Never prune an id shared by multiple rows, since its count does not describe a single document.
    can_prune = (F.count_if(F.col("spare").isNull()) == 1) & (
        F.count("spare") > F.coalesce(F.max("spare"), F.lit(0))
    )
    return materialize_for_join(
        by_doc.agg((~can_prune).alias("suspect")).where("suspect"), "suspects"
    )


def _summarize_shingle_sets(batch: pa.RecordBatch, width: int) -> list:
    sets = _build_shingle_sets(batch["text"], width)
    is_candidate = batch["suspect"].to_numpy(zero_copy_only=False)
    candidate_sets = sets.where(np.repeat(is_candidate, sets.sizes))
    digests = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else None
        for hashes in candidate_sets.lists()
    ]
    return [
        batch["doc_id"],
        batch["text_hash"],
        sets.sizes,
        digests,
        candidate_sets.to_arrow(),
    ]


def _build_ordered_sets(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return ``set_id``, ``size``, ``tokens`` and ``prefix`` for each set with enough shared shingles to match.

    The prefix contains a signature for each token that could be the first one shared with a similar set.
    """
    postings = sets.select(
        "set_id",
        F.col("n_shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("set_id")).alias("token"),
        )
        .where("holders > 1")
    )
    ordered = (
        lookup(postings, shared_shingles, "shingle", "inner")
        .groupBy("set_id", "size", "holders", "token")
        .agg(F.count("*").alias("weight"))
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "token", "weight"))).alias(
                "tokens"
            ),
            F.sum("weight").alias("shared"),
        )
        .where(
            min_jaccard.denominator * F.col("shared")
            >= min_jaccard.numerator * F.col("size")
        )
        .drop("shared")
    )
    schema = (
        "set_id BIGINT, size BIGINT, tokens ARRAY<STRUCT<holders: BIGINT, token: BIGINT, weight: BIGINT>>, "
        f"prefix {PREFIX_TYPE}"
    )
    prefixed = map_batches(
        ordered,
        lambda batch: [*batch.columns, build_prefix_signatures(batch, min_jaccard)],
        schema,
    )
    return materialize(
        prefixed.withColumn("cost", F.size("tokens") + _SET_COST), "ordered-sets"
    )


def _label_components(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return each ``set_id`` with a ``label`` that identifies its connected component."""
    labelled = sets.withColumn("label", F.col("set_id"))
    self_join_rows = labelled.select(
        "trie",
        F.lit(0).alias("shard"),
        F.lit(False).alias("visitor"),
        "label",
        "size",
        "tokens",
    )
    labelled = _relabel(labelled, _find_label_merges(self_join_rows, min_jaccard))
    for select_probes in (
        _initial_probes,
        lambda postings: _remaining_probes(
            refine_hot_signatures(postings, sets, min_jaccard)
        ),
    ):
        postings = labelled.select(
            "set_id", "trie", "label", "size", "cost", F.inline("prefix")
        )
        probes = materialize(
            select_probes(postings).select("set_id", "cost", "host").distinct(),
            "visits",
        )
        if not probes.isEmpty():
            edges = _find_label_merges(
                _build_probe_shards(labelled, probes), min_jaccard
            )
            labelled = _relabel(labelled, connected_components(edges.toDF("a", "b")))
    return materialize_for_join(labelled.select("set_id", "label"), "labels")


def _count_similar(indexed: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """For each ``set_id``, count the rows with a similar but non-identical set, as ``similar``."""

    def count_matches(group):
        ids = group["set_id"].to_numpy()
        copies = group["copies"].to_numpy()
        match_counts = np.zeros(len(group), np.int64)
        for row, matches in _find_similar_rows(group, min_jaccard):
            match_counts[matches[ids[matches] != ids[row]]] += copies[row]
        return pa.table({"set_id": ids, "similar": match_counts}).filter(
            group["visitor"]
        )

    postings = indexed.select("set_id", "trie", "size", "cost", F.inline("prefix"))
    candidates = lookup(postings, _find_host_tries(postings), "token", "inner").where(
        _SIZE_FILTER
    )
    probes = materialize(
        candidates.select("set_id", "cost", "host").distinct(), "visits"
    )
    counts = (
        _build_probe_shards(indexed, probes)
        .groupBy("trie", "shard")
        .applyInArrow(count_matches, "set_id BIGINT, similar BIGINT")
    )
    return materialize_for_join(
        counts.groupBy("set_id").agg(F.sum("similar").alias("similar")), "link-counts"
    )


def _relabel(sets: DataFrame, merges: DataFrame) -> DataFrame:
    label_mapping = materialize_for_join(merges.toDF("label", "merged"), "merges")
    return (
        lookup(sets, label_mapping, "label")
        .withColumn("label", F.coalesce("merged", "label"))
        .drop("merged")
    )


def _assign_tries(sets: DataFrame) -> DataFrame:
    """Assign each set a ``trie`` keyed by the lowest set id sharing a prefix token, splitting oversized tries."""
    postings = sets.select("set_id", "cost", F.explode("prefix.token").alias("token"))
    leaders = postings.groupBy("token").agg(F.min("set_id").alias("leader"))
    set_leaders = (
        lookup(postings, leaders, "token", "inner")
        .groupBy("set_id", "cost")
        .agg(F.min("leader").alias("leader"))
    )
    split_counts = set_leaders.groupBy("leader").agg(
        F.ceil(F.sum("cost") / TRIE_TOKENS).alias("parts")
    )
    trie = F.xxhash64("leader", F.pmod(F.xxhash64("set_id"), F.col("parts"))).alias(
        "trie"
    )
    return materialize_for_join(
        lookup(set_leaders, split_counts, "leader", "inner").select("set_id", trie),
        "homes",
    )


def _find_minority_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that pass the size filter and do not have their token's most common label.

    If two sets share a token but are not yet connected, at least one has a minority label. ``main_trie`` is
    a trie that contains a set with the token and its most common label.
    """
    by_label = postings.groupBy("token", "label").agg(
        F.count("*").alias("count"),
        F.min("trie").alias("trie"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    token_stats = by_label.groupBy("token").agg(
        F.max(F.struct("count", "label", "trie")).alias("main"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.count("*").alias("labels"),
    )
    return (
        lookup(postings, token_stats.where("labels > 1"), "token", "inner")
        .where(f"label != main.label AND {_SIZE_FILTER}")
        .select(*postings.columns, F.col("main.trie").alias("main_trie"))
    )


def _initial_probes(postings: DataFrame) -> DataFrame:
    """Select one set per token and minority label to probe a trie with the token's most common label."""
    cross_trie = _find_minority_postings(postings).where("trie != main_trie")
    representative = F.min(
        F.struct(F.xxhash64("token", "set_id"), "set_id", "cost")
    ).alias("scout")
    return (
        cross_trie.groupBy("token", "label", F.col("main_trie").alias("host"))
        .agg(representative)
        .select("scout.*", "host")
    )


def _find_host_tries(postings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per token and trie containing it (``host``), with the size bounds for a match in that trie."""
    bounds = F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    return postings.groupBy("token", F.col("trie").alias("host")).agg(
        *bounds, *extra_aggs
    )


def _remaining_probes(postings: DataFrame) -> DataFrame:
    """Pair each minority posting with every other trie that contains its token under a different label."""
    hosts = _find_host_tries(
        postings,
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    candidates = lookup(_find_minority_postings(postings), hosts, "token", "inner")
    return candidates.where(
        f"trie != host AND NOT label <=> only_label AND {_SIZE_FILTER}"
    )


def _build_probe_shards(indexed: DataFrame, probes: DataFrame) -> DataFrame:
    """Split each trie's probes into size-bounded shards and replicate the trie's sets to every shard."""
    shard_counts = probes.groupBy("host").agg(
        F.ceil(F.sum("cost") / TRIE_TOKENS).alias("shards")
    )
    shard_counts = materialize_for_join(shard_counts, "shards")
    sets = indexed.drop("prefix", "cost")
    probe_side = lookup(
        lookup(probes, shard_counts, "host", "inner"), sets, "set_id", "inner"
    ).withColumn("trie", F.col("host"))
    build_side = sets.join(shard_counts, F.col("trie") == F.col("host"))
    return probe_side.selectExpr(
        *sets.columns, "pmod(xxhash64(set_id), shards) AS shard", "true AS visitor"
    ).union(
        build_side.selectExpr(
            *sets.columns,
            "explode(sequence(0, shards - 1)) AS shard",
            "false AS visitor",
        )
    )


def _find_similar_rows(
    group: pa.Table, min_jaccard: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each build-side row index with its matching probe row indices. Self-join if there are no probes."""
    token_lists = group["tokens"].combine_chunks()
    tokens, weights, frequencies = (
        RaggedArray.of_field(token_lists, name)
        for name in ("token", "weight", "holders")
    )
    sets = list(
        map(OrderedSet, tokens.lists(), weights.lists(), group["size"].to_pylist())
    )
    is_probe = group["visitor"].to_numpy()
    build_rows = np.flatnonzero(~is_probe)
    probe_rows = np.flatnonzero(is_probe) if is_probe.any() else build_rows
    is_build_token = np.repeat(~is_probe, tokens.sizes)
    build_tokens, first_indices = np.unique(
        tokens.values[is_build_token], return_index=True
    )
    token_order = build_tokens[
        np.argsort(frequencies.values[is_build_token][first_indices], kind="stable")
    ]
    trie = SetTrie([sets[row] for row in build_rows], token_order)
    for build_index, matches in trie.matches(
        [sets[row] for row in probe_rows], min_jaccard
    ):
        yield build_rows[build_index], probe_rows[matches]


def _find_label_merges(df: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Map each ``label`` to the lowest label connected to it within a trie shard, omitting unchanged labels.

    This gives the same connectivity as emitting all similar pairs, with at most one row per set.
    """

    def merge_labels(group):
        labels, label_indices = np.unique(
            group["label"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(labels))
        for row, matches in _find_similar_rows(group, min_jaccard):
            is_connected = np.zeros(len(labels), bool)
            is_connected[roots[label_indices[matches]]] = is_connected[
                roots[label_indices[row]]
            ] = True
            roots[is_connected[roots]] = is_connected.argmax()
        changed = labels[roots] != labels
        return pa.table({"label": labels[changed], "merged": labels[roots][changed]})

    return df.groupBy("trie", "shard").applyInArrow(
        merge_labels, "label BIGINT, merged BIGINT"
    )
