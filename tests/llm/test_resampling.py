from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_matches_sql, collect_sorted
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    reference_terms,
    generate_text,
)
from wattshed.llm.crc import prefix_crcs, substring_crcs
from wattshed.llm.queries import importance_draw
from wattshed.llm.resampling import (
    HashedNgrams,
    sample_by_weight,
    importance_weights,
    resample_to_target,
)
from wattshed.llm.sql import IMPORTANCE_SAMPLE


def reference_buckets(text, features):
    words = reference_terms(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, features.longest + 1)
        for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams]


def reference_weights(rows, target, features=HashedNgrams()):
    raw_counts, target_counts = (
        Counter(b for _, text in corpus for b in reference_buckets(text, features))
        for corpus in (rows, target)
    )
    raw_total = raw_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1) * raw_total / ((raw_counts[b] + 1) * target_total)
            for b in reference_buckets(text, features)
        ]
        log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
        yield doc_id, len(reference_terms(text)), len(log_ratios), sum(
            log_ratios
        ) // max(len(log_ratios), 1)


def reference_gumbel_noise(doc_id):
    bits = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((bits + 0.5) / 2**32)))


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000, 300_000])
def test_substring_crcs_from_prefixes_match_zlib(size):
    rng = random.Random(size)
    data = rng.randbytes(size)
    spans = [
        (0, size),
        (size, size),
        *(sorted(rng.choices(range(size + 1), k=2)) for _ in range(300)),
    ]
    spans += [
        (0, length)
        for length in (63, 64, 65, 4095, 4096, 4097, 64**3)
        if length <= size
    ]
    crcs = substring_crcs(
        prefix_crcs(np.frombuffer(data, np.uint8)), *np.array(spans).T
    )
    assert crcs.tolist() == [zlib.crc32(data[start:end]) for start, end in spans]


@pytest.mark.parametrize(
    "features", [HashedNgrams(), HashedNgrams(longest=4, buckets=7)]
)
@pytest.mark.parametrize(
    "target",
    [[(1, generate_text(3, 200)), (None, None), (1, "Ünïcödé")], []],
    ids=["target", "none"],
)
def test_weights_match_reference_on_edge_case_rows(spark, features, target):
    rows = [*edge_case_rows(), (7, "ONE"), (8, "One,  two_three\n\tÉ é"), (9, "?!")]
    weights = importance_weights(
        documents(spark, rows), documents(spark, target), features
    )
    assert collect_sorted(weights.drop("text_hash")) == sort_rows(
        reference_weights(rows, target, features)
    )


@pytest.mark.parametrize(
    "ids",
    [range(3000), [-(2**63), *range(-2000, 2000, 3), 2**63 - 1]],
    ids=["dense", "extreme"],
)
def test_ranks_are_consecutive_across_ranges_and_ties_break_by_lowest_id(
    spark, monkeypatch, ids
):
    monkeypatch.setattr("wattshed.operators.numbering.SMALLEST_RANGE", 100)
    # The weights cancel the Gumbel noise, leaving only three distinct scores.
    rows = [
        (n, 0, 19 if n % 10 == 0 else 20, n % 3 - reference_gumbel_noise(n))
        for n in ids
    ]
    sampled_df = sample_by_weight(
        spark.createDataFrame(
            rows, "doc_id LONG, text_hash LONG, n_words LONG, weight LONG"
        ),
        0.58,
    )
    eligible_ids = sorted((n for n in ids if n % 10), key=lambda n: (-(n % 3), n))
    ranks = {
        n: rank
        for rank, n in enumerate(eligible_ids[: 58 * len(eligible_ids) // 100], 1)
    }
    assert collect_sorted(sampled_df, "doc_id", "score", "rank") == [
        (n, n % 3, ranks.get(n)) for n in ids
    ]


def test_duplicate_rows_and_null_ids_get_distinct_ranks(spark):
    docs = documents(spark, edge_case_rows())
    scored_rows = sample_by_weight(
        importance_weights(docs, docs.limit(5)), share=1
    ).collect()
    assert len(scored_rows) == len(edge_case_rows()) and all(
        row.score is not None for row in scored_rows
    )
    ranked_rows = sorted(
        (row for row in scored_rows if row.rank), key=lambda row: row.rank
    )
    assert [row.rank for row in ranked_rows] == list(range(1, 8))
    assert [row.score for row in ranked_rows] == sorted(
        (row.score for row in scored_rows if row.n_words >= 20), reverse=True
    )


def test_resampling_favours_target_distribution_and_preserves_columns(
    spark, either_join
):
    def generate_off_target_text(seed):
        return generate_text(seed, 60, 50).translate(
            str.maketrans("aeiotnslrd", "bcfghjkmpq")
        )

    docs = documents(
        spark,
        [
            (n, generate_off_target_text(n) if n % 4 else generate_text(n, 60, 50))
            for n in range(400)
        ],
    )
    sampled_df = resample_to_target(
        docs,
        documents(spark, [(n, generate_text(1000 + n, 600, 50)) for n in range(200)]),
        share=0.1,
    )
    assert sampled_df.count() == 40 and sampled_df.exceptAll(docs).isEmpty()
    assert sampled_df.where("doc_id % 4 = 0").count() >= 36


def test_rejects_invalid_settings(spark):
    for settings in ({"longest": 0}, {"buckets": 0}, {"buckets": 10**9}):
        with pytest.raises(ValueError):
            HashedNgrams(**settings)
    with pytest.raises(ValueError):
        sample_by_weight(spark.range(1), share=25)


def test_sample_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        importance_draw(spark, sample_folder), IMPORTANCE_SAMPLE, sample_folder
    )
