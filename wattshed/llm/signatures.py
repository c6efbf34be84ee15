"""The upper levels of the Jaccard join's prefix tree, which are spread over the cluster as rows.

Take the tokens that two similar sets share, in the global order. The first of them lies in both prefixes. The
second can't lie much further on, or too little would remain, and so forth. A *signature* is such a possible
beginning of the shared tokens; it may also end with the claim that no more are shared. Replacing a signature,
for all its holders, by those that are one step longer therefore loses no link.

A signature has a ``token``, the hash of its tokens; the ``stem`` that it extends; the number of the set's tokens
that it has ``used`` up and the weight it has ``matched``; its ``reach``, the size of the largest set for which
that and all the rest would be enough; and its ``fanout``, the number of ways to extend it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.words import RaggedArray, sizes_to_offsets, mix64, concat_ranges
from wattshed.llm.workers import map_partitions
from wattshed.operators.columns import union_batches
from wattshed.operators.lookups import lookup
from wattshed.session import materialize, materialize_for_join, materialize_with_metric

# A visit to a trie costs about as much as this many signatures, and a level of the tree is only worth its jobs
# for this many visits. Results depend on neither.
PROBE_COST = 8
MIN_PROBES = 5_000

_SIGNATURE_FIELDS = ("token", "stem", "used", "matched", "reach", "fanout")
_SET_COLUMNS = ("set_id", "trie", "label", "size", "cost")
_SIGNATURES_PER_BATCH = 100_000

PREFIX_TYPE = (
    f"ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in _SIGNATURE_FIELDS)}>>"
)


def _extend_signatures(
    sets: pa.RecordBatch, least: Fraction, rows: np.ndarray, *stems: np.ndarray
) -> tuple[np.ndarray, list]:
    """The signatures that are one step longer, and the row of the set that each belongs to.

    `stems` are the ``token``, ``used`` and ``matched`` of signatures of the sets in `rows`, and the size of the
    smallest set that holds each.
    """
    tokens, weights = (
        RaggedArray.of_field(sets["tokens"], name) for name in ("token", "weight")
    )
    passed = sizes_to_offsets(weights.values)
    part = least.numerator
    whole = least.numerator + least.denominator

    def choices(
        starts: np.ndarray, ends: np.ndarray, lacking: np.ndarray
    ) -> np.ndarray:
        """How many places from a start on leave enough weight. The end is a place too, and stands for no token."""
        return (
            np.clip(
                passed.searchsorted(passed[ends] - lacking, "right"), starts, ends + 1
            )
            - starts
        )

    stem, used, matched, smallest = stems
    size, starts, ends = (
        sets["size"].to_numpy()[rows],
        tokens.bounds[rows] + used,
        tokens.bounds[rows + 1],
    )
    needed = -np.minimum(
        -part * size // least.denominator, -part * (size + smallest) // whole
    )
    counts = choices(starts, ends, needed - matched)
    rows, stem, matched, size, ends, needed = np.repeat(
        [rows, stem, matched, size, ends, needed], counts, axis=1
    )
    places = concat_ranges(starts, counts)
    step, weight = (
        each.values.take(places, mode="clip") * (places < ends)
        for each in (tokens, weights)
    )
    token = mix64(mix64(stem.view(np.uint64) + 1) + step.view(np.uint64)).view(np.int64)
    reach = (matched + passed[ends] - passed[places]) * whole // part - size
    fanout = choices(places + 1, ends, needed - matched - weight)
    return rows, [
        token,
        stem,
        places + 1 - tokens.bounds[rows],
        matched + weight,
        reach,
        fanout,
    ]


def build_prefix_signatures(sets: pa.RecordBatch, least: Fraction) -> pa.ListArray:
    """For each set of ``size`` and ``tokens``, its signatures of one token."""
    rows, signatures = _extend_signatures(
        sets, least, np.arange(len(sets)), *np.zeros((4, len(sets)), np.int64)
    )
    bounds = rows.searchsorted(np.arange(len(sets) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(signatures, _SIGNATURE_FIELDS)
    )


def _extend_postings(
    postings: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    fields = ["token", "used", "matched", "smallest"]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            fanouts = RaggedArray.of_field(batch["stems"], "fanout")
            stems = [
                fanouts.owners,
                *(RaggedArray.of_field(batch["stems"], name).values for name in fields),
            ]
            cuts = 1 + np.flatnonzero(
                np.diff(fanouts.values.cumsum() // _SIGNATURES_PER_BATCH)
            )
            for some in zip(*(np.split(values, cuts) for values in stems)):
                rows, signatures = _extend_signatures(batch, least, *some)
                yield [*(batch[name].take(rows) for name in _SET_COLUMNS), *signatures]

    # A set has at most as many signatures with one stem as it has tokens.
    stems = postings.groupBy(*_SET_COLUMNS, "stem").agg(
        F.collect_list(F.struct(*fields, "fanout")).alias("stems")
    )
    schema = ", ".join(f"{name} BIGINT" for name in (*_SET_COLUMNS, *_SIGNATURE_FIELDS))
    return map_partitions(
        lookup(stems, sets.select("set_id", "tokens"), "set_id", "inner"),
        extend,
        schema,
    )


def _estimate_probe_counts(postings: DataFrame) -> tuple[DataFrame, int]:
    """The signatures that cause ``visits``, with a bound on those, and that bound for all that are ``crowded``.

    Visits are made by the holders that lack the commonest label, to all other tries with a holder.
    """
    by_label = postings.groupBy("token", "label").count()
    outsiders = by_label.groupBy("token").agg(
        (F.sum("count") - F.max("count")).alias("outsiders")
    )
    spread = postings.groupBy("token", "stem").agg(
        F.count_distinct("trie").alias("tries"),
        F.sum("fanout").alias("growth"),
        F.min("size").alias("smallest"),
    )
    visits = F.col("outsiders") * (F.col("tries") - 1.0)
    crowded = (F.col("growth") > 0) & (F.col("growth") < PROBE_COST * visits)
    loads = spread.join(outsiders, "token").where(visits > 0)
    loads = loads.select(
        "token", "stem", "smallest", visits.alias("visits"), crowded.alias("crowded")
    )
    return materialize_with_metric(
        loads,
        "loads",
        F.coalesce(F.sum(F.when(F.col("crowded"), F.col("visits"))), F.lit(0)),
    )


def refine_hot_signatures(
    postings: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """The postings that cause visits, with crowded signatures lengthened for as long as that halves their visits.

    A signature is crowded if its longer ones cost less than its visits. Where they don't help, as among sets that
    really share much, it stays as it is. Trying thus costs at most a constant factor.
    """
    settled = []
    loads, crowd = _estimate_probe_counts(postings)
    while crowd >= MIN_PROBES:
        crowded = loads.where("crowded").select("token", "smallest", "visits")
        longer = materialize(
            _extend_postings(lookup(postings, crowded, "token", "inner"), sets, least),
            "signatures",
        )
        after = _estimate_probe_counts(longer)[0]
        left = after.groupBy(F.col("stem").alias("token")).agg(
            F.sum("visits").alias("left")
        )
        helped = (
            lookup(crowded, left, "token")
            .where("2 * coalesce(left, 0) <= visits")
            .select("token")
        )
        helped = materialize_for_join(helped, "lengthened")
        settled.append(
            lookup(
                postings,
                lookup(loads, helped, "token", "left_anti").select("token"),
                "token",
                "inner",
            )
        )
        postings = longer
        loads = lookup(after, helped.toDF("stem"), "stem", "inner")
        crowd = loads.where("crowded").agg(F.sum("visits")).first()[0] or 0
    return union_batches(
        [*settled, lookup(postings, loads.select("token"), "token", "inner")]
    )
