"""Queries that run operators with defaults on a folder's ``documents``, ``labels``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.corpus import read_table, tokenizer_path
from wattshed.llm.exact_dedup import DigestIndex
from wattshed.llm.jaccard import jaccard_groups
from wattshed.llm.licences import scan_licences
from wattshed.llm.line_dedup import drop_repeated_lines
from wattshed.llm.packing import tokenize_and_split, pack_pieces
from wattshed.llm.quality import QualityModel, fit_quality_model, score_quality
from wattshed.llm.resampling import sample_by_weight, importance_weights
from wattshed.llm.search import build_search_index, search
from wattshed.llm.secrets import GENERIC_RULES, scan_secrets
from wattshed.llm.sentence_pieces import encode_pieces
from wattshed.llm.trigrams import get_or_build_trigram_index
from wattshed.llm.warc import read_pages, write_archives

PACKING_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def held_out() -> Column:
    """Return a predicate that selects the one third of ids held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the `held_out` set."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return fit_quality_model(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(
        read_table(spark, folder, "documents"), tokenizer_path(PACKING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence whose text each document matches, and the licences it declares."""
    return scan_licences(read_table(spark, folder, "documents")).withColumn(
        "licences", F.array_join("licences", ",")
    )


def documents_without_repeated_lines(
    spark: SparkSession, folder: str, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Deduplicate line spans of at least `min_lines` or `min_words`. ``min_lines=1`` removes all boilerplate."""
    return drop_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        min_lines,
        min_words,
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and the lowest id in its connected component (Jaccard >= 0.8)."""
    return jaccard_groups(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        read_table(spark, folder, "documents"), tokenizer_path(SENTENCEPIECE_MODEL)
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_ids"), "ids", "round_trip"
    )


def exact_duplicate_groups(
    spark: SparkSession, folder: str, index_folder: str | None = None
) -> DataFrame:
    """Add all documents to a digest index and map each to the canonical document of its duplicate group."""
    indexed = DigestIndex(spark, index_folder).add(
        read_table(spark, folder, "documents")
    )
    return indexed.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def secret_findings(
    spark: SparkSession, folder: str, index_folder: str | None = None
) -> DataFrame:
    """Return each document's finding count per generic rule, a digest of those findings, and the spans of all rules.

    If `index_folder` is set, the trigram index is persisted there for later scans of the same documents.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in GENERIC_RULES]
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_secrets(
        docs,
        index=get_or_build_trigram_index(docs, index_folder) if index_folder else None,
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Write pages to new WARC archives and read back each page's record type, payload size and payload digest."""
    return read_pages(
        write_archives(read_table(spark, folder, "pages"), archive_folder)
    ).select(
        "page_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_matches(
    spark: SparkSession, folder: str, index_folder: str | None = None
) -> DataFrame:
    """Build a new index of all documents and return the top ten BM25 matches for each benchmark item."""
    index = build_search_index(read_table(spark, folder, "documents"), index_folder)
    return search(index, read_table(spark, folder, "benchmark"))


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Weight documents by similarity to the benchmark and rank a 25% sample of those with at least 20 words."""
    weights = importance_weights(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return sample_by_weight(weights).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
