"""Ranked lexical search: BM25 over an inverted index that is sharded by document.

The index is written in one pass without a shuffle and can be reused across searches. A search reads the posting
blocks for its query terms and groups them by shard, so frequent terms don't cause skew. Each shard returns a
top-k heap per query, and the heaps are merged. Results are exact.

Posting blocks don't depend on corpus statistics, so the union of several indexes is a valid index of all their
documents. This allows a growing corpus to be indexed incrementally.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.llm.corpus import doc_id, sanitize_text
from wattshed.llm.max_score import Bm25, IndexShard
from wattshed.llm.postings import count_terms, build_shards
from wattshed.llm.workers import map_batches, map_partitions
from wattshed.operators.lookups import lookup
from wattshed.operators.versions import top_per_key
from wattshed.session import (
    materialize_for_join,
    materialize_with_metric,
    new_scratch_path,
)

# Bytes of text per shard, and query terms sent to a shard per batch. Neither affects the results.
SHARD_BYTES = 32 << 20
TERMS_PER_BATCH = 100_000

# Each shard is sorted by term, so small Parquet pages let a search with few terms skip most of the data.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}
_MAX_PUSHDOWN_TERMS = 500

_INDEX_SCHEMA = (
    "shard BIGINT, term STRING, n_docs INT, first_doc INT, last_doc INT, top_count INT, postings BINARY, "
    "doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>"
)


def build_search_index(
    docs: DataFrame, folder: str | None = None, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write an inverted index of the full texts to a new Parquet `folder` (default: a scratch path) and return it.

    Terms are split on ASCII punctuation, control characters and whitespace. Only A to Z are lower-cased. Every
    row with at least one term is indexed, including duplicates and rows with a null id; null and empty texts are
    skipped. Other columns are ignored. Empty input produces an empty index.

    Each index row is a block of postings for one ``term`` in one ``shard``. Each shard also has a metadata row
    with a null term, which holds the ``doc_ids`` and ``lengths`` of its documents.
    """
    if shard_bytes < 1:
        raise ValueError("shard_bytes must be positive")
    column_names = StructType.fromDDL(_INDEX_SCHEMA).names
    # Start shard ids at a random offset to avoid collisions when indexes are unioned.
    shard_id_offset = -(uuid.uuid4().int % 2**62)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        first_shard_id = shard_id_offset + (TaskContext.get().partitionId() << 32)
        for shard_id, (metadata, blocks) in enumerate(
            build_shards(batches, shard_bytes), first_shard_id
        ):
            for columns, n_rows in ((metadata, 1), (blocks, len(blocks["term"]))):
                yield [
                    np.full(n_rows, shard_id),
                    *(columns.get(name, pa.nulls(n_rows)) for name in column_names[1:]),
                ]

    index = map_partitions(
        docs.select(doc_id(), sanitize_text()), index_partition, _INDEX_SCHEMA
    )
    folder = folder or new_scratch_path(docs.sparkSession, "search-index")
    index.write.options(**_PARQUET_PAGE_OPTIONS).parquet(folder)
    return docs.sparkSession.read.schema(_INDEX_SCHEMA).parquet(folder)


def _corpus_size(shard_metadata: DataFrame) -> tuple[int, int]:
    """Return the number of indexed documents and the total number of term occurrences."""
    shard_length = F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda total, length: total + length
    )
    duplicate_count = F.count("*") - F.count_distinct("roster")
    n_docs, n_terms, n_duplicates = shard_metadata.agg(
        F.sum(F.size("lengths")), F.sum(shard_length), duplicate_count
    ).first()
    if n_duplicates:
        raise ValueError("the index holds a shard twice; unite each index only once")
    return n_docs or 0, n_terms or 0


def _query_terms(queries: DataFrame) -> tuple[DataFrame, int]:
    """Return each query's distinct terms with their frequency (``repeats``) and ``batch``, plus the batch count."""

    def count_query_terms(batch: pa.RecordBatch) -> list:
        terms, rows, term_freqs, _ = count_terms(batch["text"])
        return [
            batch["query"].take(rows),
            batch["item_id"].take(rows),
            terms.dictionary_decode(),
            term_freqs,
        ]

    item_id = F.col("item_id").cast("bigint").alias("item_id")
    numbered = queries.select(
        F.monotonically_increasing_id().alias("query"), item_id, sanitize_text()
    )
    terms = map_batches(
        numbered,
        count_query_terms,
        "query BIGINT, item_id BIGINT, term STRING, repeats INT",
    )
    terms, n_terms = materialize_with_metric(terms, "query-terms", F.count("*"))
    n_batches = max(1, math.ceil(n_terms / TERMS_PER_BATCH))
    return (
        terms.withColumn("batch", F.pmod(F.hash("query"), F.lit(n_batches))),
        n_batches,
    )


def _select_posting_blocks(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the posting blocks for the query terms, each with the query ``batches`` that need it."""
    term_batches = terms.groupBy("term").agg(F.collect_set("batch").alias("batches"))
    term_batches = materialize_for_join(
        term_batches, "wanted-terms", F.octet_length("term") + 4 * F.size("batches")
    )
    if (
        len(pushdown_terms := term_batches.select("term").take(_MAX_PUSHDOWN_TERMS + 1))
        <= _MAX_PUSHDOWN_TERMS
    ):
        index = index.where(F.col("term").isin([term for (term,) in pushdown_terms]))
    return lookup(index.drop("doc_ids", "lengths"), term_batches, "term", "inner")


def _search_shard(
    shard: IndexShard, doc_ids: pa.Array, query_terms: pa.StructArray, k: int
) -> pa.Table:
    """Return one shard's top `k` documents for each query in a batch. `query_terms` must be sorted by query."""
    term_ids = pc.index_in(query_terms.field("term"), shard.terms)
    query_terms, term_ids = query_terms.filter(
        term_ids.is_valid()
    ), term_ids.drop_null().to_numpy().astype(np.int64)
    weights = query_terms.field("weight").to_numpy()
    _, starts, sizes = np.unique(
        query_terms.field("query").to_numpy(), return_index=True, return_counts=True
    )
    hits = [
        (start, *hit)
        for start, end in zip(starts, starts + sizes)
        for hit in shard.best(term_ids[start:end], weights[start:end], k)
    ]
    rows, scores, doc_indices = np.array(hits, np.int64).reshape(-1, 3).T
    query_keys = {
        name: query_terms.field(name).take(rows) for name in ("query", "item_id")
    }
    return pa.table(
        {**query_keys, "doc_id": doc_ids.take(doc_indices), "score": scores}
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return up to `k` top documents with a positive score for each query row of ``item_id`` and ``text``.

    A term's weight is its IDF, ``ln((2 * n_docs + 2) / (2 * doc_freq + 1))`` in thousandths, multiplied by its
    frequency in the query. Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Ties are broken by
    ascending id, nulls last. Each row is a separate query of any length, even with a null or duplicate id.
    A query returns no rows if none of its terms are indexed or the index is empty. Other columns are ignored.
    `index` may be a union of indexes; including the same index twice raises `ValueError`.
    """
    if k < 1:
        raise ValueError("k must be positive")
    index = index.select(*StructType.fromDDL(_INDEX_SCHEMA).names)
    shard_metadata = index.where(F.col("term").isNull()).selectExpr(
        "shard AS roster", "doc_ids", "lengths"
    )
    n_docs, n_terms = _corpus_size(shard_metadata)

    terms, n_batches = _query_terms(queries)
    blocks = _select_posting_blocks(index, terms)
    idf = F.floor(1000 * F.ln((2 * n_docs + 2) / (2 * F.sum("n_docs") + 1))).alias(
        "rarity"
    )
    weighted_terms = lookup(
        terms, blocks.groupBy("term").agg(idf).where("rarity > 0"), "term", "inner"
    )
    entry = F.struct(
        "query", "item_id", "term", (F.col("rarity") * F.col("repeats")).alias("weight")
    )
    query_batches = weighted_terms.groupBy("batch").agg(
        F.sort_array(F.collect_list(entry)).alias("asked")
    )
    query_batches = materialize_for_join(
        query_batches, "query-batches", F.octet_length(F.to_json("asked"))
    )

    def search_group(request, shard_blocks):
        if not len(request) or not len(shard_blocks):
            return pa.table(
                dict.fromkeys(
                    ["query", "item_id", "doc_id", "score"], pa.array([], pa.int64())
                )
            )
        doc_ids, lengths, query_terms = (
            request[name][0].values for name in ("doc_ids", "lengths", "asked")
        )
        tie_breakers = -pc.rank(doc_ids).to_numpy().astype(np.int64)
        shard = IndexShard(
            shard_blocks,
            scoring.dampings(lengths.to_numpy(), n_docs, n_terms),
            tie_breakers,
        )
        return _search_shard(shard, doc_ids, query_terms, k)

    requests = shard_metadata.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.lit(n_batches - 1)))
    )
    requests = lookup(requests, query_batches, "batch", "inner").groupBy(
        "batch", "roster"
    )
    block_groups = (
        blocks.withColumn("batch", F.explode("batches"))
        .drop("batches")
        .groupBy("batch", "shard")
    )
    hits = requests.cogroup(block_groups).applyInArrow(
        search_group, "query BIGINT, item_id BIGINT, doc_id BIGINT, score BIGINT"
    )
    top_hits = top_per_key(
        hits, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, "rank"
    )
    return top_hits.select("item_id", "rank", "doc_id", "score")
