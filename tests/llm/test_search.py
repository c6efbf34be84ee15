from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, collect_sorted
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    reference_terms,
    generate_text,
)
from wattshed.llm.max_score import Bm25, IndexShard
from wattshed.llm.postings import encode_varints, build_shards, decode_varints
from wattshed.llm.queries import benchmark_matches
from wattshed.llm.search import build_search_index, search
from wattshed.llm.sql import BENCHMARK_MATCHES


def reference_bm25_search(rows, queries, k=10, k1=8, b=75):
    docs = [
        (doc_id, Counter(terms))
        for doc_id, text in rows
        if (terms := reference_terms(text))
    ]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    total_terms = sum(c.total() for _, c in docs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    for item_id, text in queries:
        query_terms, scored_docs = reference_terms(text), []
        for doc_id, counts in docs:
            norm = 100 - b + b * counts.total() * len(docs) // total_terms
            impacts = (
                idf[t] * (10**9 * counts[t] // (1000 * counts[t] + k1 * norm))
                for t in query_terms
                if t in counts
            )
            scored_docs.append((-sum(impacts), doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored_docs)[:k], 1):
            if score:
                yield item_id, rank, doc_id, -score


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def corpus():
    """Return documents with random IDs and widely varying lengths, a third of which have identical text."""
    rng = random.Random(0)
    texts = [
        (
            generate_text(n, int(400 ** rng.random()), 2000)
            if n % 3
            else generate_text(0, 30, 2000)
        )
        for n in range(4500)
    ]
    return list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))


def test_varints_round_trip_at_every_width():
    numbers = np.array(
        [
            2**31 - 1,
            0,
            127,
            128,
            1,
            2**14 - 1,
            2**14,
            2**21,
            2**28 - 1,
            2**28,
            255,
            256,
        ],
        np.int32,
    )
    encoded, widths = encode_varints(numbers)
    assert widths.tolist() == [5, 1, 1, 2, 1, 2, 3, 4, 4, 5, 2, 2]
    assert decode_varints(encoded).tolist() == numbers.tolist()


@pytest.mark.parametrize(("k", "k1", "b"), [(10, 8, 75), (1, 12, 100), (300, 0, 0)])
def test_pruning_preserves_ranking(spark, corpus, k, k1, b):
    queries = [(n, generate_text(n, 1 + n % 30, 2000)) for n in range(40)] + [
        (40, generate_text(0, 30, 2000))
    ]
    index = build_search_index(documents(spark, corpus).repartition(2))
    results_df = search(index, items(spark, queries), k, Bm25(k1, b))
    assert collect_sorted(results_df) == sort_rows(
        reference_bm25_search(corpus, queries, k, k1, b)
    )


def test_search_combines_incremental_indexes_and_rejects_duplicate_shards(
    spark, corpus, tmp_path
):
    queries = [(n, generate_text(n, 1 + n, 2000)) for n in range(10)]
    for day, batch in enumerate([corpus[:600], [], corpus[600:1000]]):
        index = build_search_index(
            documents(spark, batch), str(tmp_path / f"day={day}")
        )
    results_df = search(spark.read.parquet(str(tmp_path)), items(spark, queries))
    assert collect_sorted(results_df) == sort_rows(
        reference_bm25_search(corpus[:1000], queries)
    )
    with pytest.raises(ValueError, match="holds a shard twice"):
        search(index.union(index), items(spark, queries))


def test_ranking_is_independent_of_shard_and_batch_size(
    spark, corpus, tmp_path, monkeypatch, either_join
):
    monkeypatch.setattr("wattshed.llm.search.TERMS_PER_BATCH", 20)
    rows = corpus[:600] + [(n, generate_text(n, 90_000)) for n in range(3)]
    queries = [(n, generate_text(n, 8)) for n in range(12)]
    index = build_search_index(
        documents(spark, rows).repartition(2), str(tmp_path / "index"), shard_bytes=1
    )
    assert index.select("shard").distinct().count() > 2
    results_df = search(
        spark.read.parquet(str(tmp_path / "index")), items(spark, queries)
    )
    assert collect_sorted(results_df) == sort_rows(reference_bm25_search(rows, queries))


def test_small_term_filter_is_pushed_down_to_index_scan(spark):
    rows = [(n, " ".join(f"t{n}x{m} t{m}" for m in range(500))) for n in range(40)]
    queries = [(1, "t7x7 t39x499 t3")]
    results_df = search(
        build_search_index(documents(spark, rows)), items(spark, queries)
    )
    assert collect_sorted(results_df) == sort_rows(reference_bm25_search(rows, queries))
    assert "In(term, [" in results_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_documents_and_queries(spark):
    queries = [*edge_case_rows(), (8, "unknown"), (9, "ÜNïCöDé; ünïcödé_END")]
    results_df = search(
        build_search_index(documents(spark, edge_case_rows())), items(spark, queries)
    )
    assert collect_sorted(results_df) == sort_rows(
        reference_bm25_search(edge_case_rows(), queries)
    )


@pytest.mark.parametrize(
    ("rows", "queries"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "?")], [(1, None)])]
)
def test_returns_empty_result_when_nothing_matches(spark, rows, queries):
    results_df = search(
        build_search_index(documents(spark, rows)), items(spark, queries)
    )
    assert (
        results_df.columns == ["item_id", "rank", "doc_id", "score"]
        and results_df.isEmpty()
    )


def test_block_max_prunes_candidates_without_decoding_their_blocks():
    # The first text gives the posting list for "weak" a high upper bound, so any document with "rare" could rank first.
    # Only the low block-max scores of the later blocks allow those candidates to be pruned.
    texts = ["weak " * 9, "rare " + "weak " * 3 + "pad " * 4]
    texts += [
        f"{'pad' if n % 50 else 'rare'} {'pad' if n % 2 else 'weak'} " + "pad " * 6
        for n in range(8000)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    ((doc_metadata, blocks),) = build_shards(iter([batch]), 1 << 30)
    (lengths,) = doc_metadata["lengths"]
    shard = IndexShard(
        pa.table(blocks),
        Bm25().dampings(lengths, len(texts), int(lengths.sum())),
        -np.arange(len(texts)),
    )
    assert shard.terms.to_pylist() == ["pad", "rare", "weak"]
    assert [
        doc for _, doc in shard.best(np.array([1, 2]), np.array([4000, 700]), k=1)
    ] == [1]
    weak_blocks_decoded = shard.is_open[np.array(blocks["term"]) == "weak"]
    assert len(weak_blocks_decoded) > 30 and weak_blocks_decoded.sum() <= 2


def test_length_normalization_does_not_overflow_on_large_corpus():
    assert Bm25().dampings(np.array([10**8]), 10**11, 10**14).tolist() == [
        8 * (25 + 75 * 10**5)
    ]


def test_sample_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        benchmark_matches(spark, sample_folder), BENCHMARK_MATCHES, sample_folder
    )
