"""Corpus-wide deduplication of runs of lines, using winnowing over line hashes.

A *window* is a minimal run of lines that meets the line or word threshold, and its minimum line hash is a
fingerprint (Schleimer, Wilkerson and Aiken, 2003). Identical runs contain identical windows, so they always
share a fingerprint at the same offset, and only positions with a duplicate fingerprint are candidates.

Candidates are expanded in both directions, up to the maximum window size. Identical expansions are compared
with their first occurrence rather than pairwise, so a line that appears in every document costs no more
than any other. The expansions of a longer run overlap, so the entire run is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.values import evaluate_once
from wattshed.llm.corpus import (
    ROW_KEY,
    join_annotations,
    doc_id,
    text_hash,
    unpack_documents,
    sanitize_text,
)
from wattshed.llm.workers import map_rows
from wattshed.operators.lookups import lookup
from wattshed.session import materialize, materialize_for_join


def winnow(
    hashes: list[int], word_counts: list[int], min_lines: int, min_words: int
) -> list[int]:
    """Return the distinct positions of each window's minimum hash, choosing the leftmost on ties."""
    positions = set()
    for start in range(len(hashes)):
        for end in range(start + 1, min(start + min_lines, len(hashes)) + 1):
            if end - start == min_lines or sum(word_counts[start:end]) >= min_words:
                positions.add(min(range(start, end), key=hashes.__getitem__))
                break
    return sorted(positions)


def _compute_fingerprints(
    docs: DataFrame, min_lines: int, min_words: int, span: int
) -> DataFrame:
    """Return each fingerprint with its context lines, where ``centre`` is its index within that context."""

    def extract_fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text in rows:
            lines = {
                line_no: line
                for line_no, line in enumerate(map(bytes.strip, text.split(b"\n")))
                if line
            }
            line_numbers = list(lines)
            hashes = [xxhash.xxh3_64_intdigest(line) - 2**63 for line in lines.values()]
            word_counts = [
                len(line.split(maxsplit=min_words - 1)) for line in lines.values()
            ]
            for pos in winnow(hashes, word_counts, min_lines, min_words):
                context = slice(max(0, pos - span + 1), pos + span)
                yield *key, hashes[pos], pos - context.start, line_numbers[
                    context
                ], hashes[context], word_counts[context]

    schema = (
        "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT, centre INT, "
        "numbers ARRAY<INT>, hashes ARRAY<BIGINT>, words ARRAY<INT>"
    )
    return map_rows(
        docs.select(doc_id(), text_hash(), sanitize_text().cast("binary")),
        extract_fingerprints,
        schema,
    )


def _expand_candidate_runs(
    candidates: DataFrame, min_lines: int, min_words: int, span: int
) -> DataFrame:
    """Return the hash, first line and last line of each qualifying run of up to `span` lines around a candidate."""
    left = F.col("left")
    right = F.col("right")
    centre = F.col("centre")

    def slice_run(col_name: str) -> Column:
        return F.slice(col_name, left + 1, right - left + 1)

    word_count = F.aggregate(
        slice_run("words"), F.lit(0), lambda total, count: total + count
    )
    return (
        candidates.withColumn("left", F.explode(F.sequence(F.lit(0), centre)))
        .withColumn(
            "right",
            F.explode(F.sequence(centre, F.least(left + span, F.size("hashes")) - 1)),
        )
        .where((right - left + 1 >= min_lines) | (word_count >= min_words))
        .select(
            *ROW_KEY,
            F.xxhash64(slice_run("hashes")).alias("run"),
            F.get("numbers", left).alias("first_line"),
            F.get("numbers", right).alias("last_line"),
        )
    )


def find_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return `ROW_KEY` and ``lines``, the sorted zero-based line numbers that `drop_repeated_lines` removes."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    # Single-line expansions wouldn't overlap, so blank lines inside a run would be left behind.
    span = max(min_lines, 2)
    fingerprints = materialize(
        _compute_fingerprints(docs, min_lines, min_words, span), "line-fingerprints"
    )
    repeated = (
        fingerprints.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    runs = _expand_candidate_runs(
        lookup(fingerprints, repeated, "fingerprint", "inner"),
        min_lines,
        min_words,
        span,
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY, "first_line"
    )
    earliest = (
        runs.groupBy("run")
        .agg(F.min(sort_key).alias("earliest"), F.count("*").alias("count"))
        .where("count > 1")
    )
    duplicates = lookup(runs, earliest, "run", "inner").where(
        sort_key > F.col("earliest")
    )
    lines = duplicates.select(
        *ROW_KEY, F.explode(F.sequence("first_line", "last_line")).alias("line")
    )
    return lines.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines or `min_words` words.

    Occurrences are ordered by document id and then line number, and the first occurrence of every line is
    kept. Lines are compared by 64-bit hash after trimming ASCII whitespace. Blank lines are ignored when
    matching and are only removed from inside a run. Null ids sort last, different texts with the same id
    are ordered by hash, and rows with the same id and text get the same result.

    Returns all rows with the deduplicated ``text`` and a ``removed_lines`` count. Text with nothing to remove,
    including null or empty text, is unchanged. Long text is processed in full. Other columns pass through
    regardless of name, except ``removed_lines`` and ``n_chars``. Empty input produces empty output.
    """
    deletions = materialize_for_join(
        find_repeated_lines(docs, min_lines, min_words),
        "deletions",
        4 * F.size("lines"),
    )

    def apply_deletions(lines: Column) -> Column:
        keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "lines")
        return F.array_join(F.transform(keep_indices, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(
        evaluate_once(F.split("row.text", "\n"), apply_deletions)
    )
    removed_count = F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint")
    return unpack_documents(
        join_annotations(docs, deletions), text, removed_lines=removed_count
    )
