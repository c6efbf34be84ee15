"""An inverted index of character trigrams, searched with Boolean queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012): a match of
``secret|token`` requires (sec, ecr, cre and ret) or (tok, oke and ken). Trigrams are lowercased, so one
index supports patterns in any case. Executors run only built-in Spark functions.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import groupby
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.files import FileSystemClient
from wattshed.functions.values import evaluate_once
from wattshed.llm.corpus import checksum, doc_id, sanitize_text

# Maximum number of exact strings to track for a subpattern before falling back to a less selective query.
_MOST_SPELLINGS = 8
# Texts over this many bytes are indexed in overlapping windows to bound the size of each trigram array.
_WINDOW = 1 << 18
_MOST_TRIGRAM_BYTES = 12


class TrigramQuery(NamedTuple):
    """A Boolean query over trigrams and nested queries: AND if `needs_all` is true, otherwise OR."""

    needs_all: bool
    terms: tuple[str | TrigramQuery, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


ANY_TEXT = TrigramQuery(True, ())


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != ANY_TEXT))
    )


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(terms))
    return ANY_TEXT if ANY_TEXT in terms else TrigramQuery(False, terms)


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in sorted(known)
    )


def _analyze_sequence(items: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact strings a subpattern can match if there are few, otherwise a query all its matches satisfy."""
    exact_strings, required = {""}, []
    for match_info in (_analyze_node(*item) for item in items):
        if isinstance(match_info, TrigramQuery):
            required += [exact_strings, match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) > _MOST_SPELLINGS:
            required.append(exact_strings)
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_node(kind: object, value) -> set[str] | TrigramQuery:
    if kind is syntax.LITERAL and value < 128:
        return {chr(value).lower()}
    if kind is syntax.RANGE and value[1] < 128:
        return {chr(code).lower() for code in range(value[0], value[1] + 1)}
    if kind in (syntax.IN, syntax.BRANCH):
        options = (
            [_analyze_node(*item) for item in value]
            if kind is syntax.IN
            else list(map(_analyze_sequence, value[1]))
        )
        if (
            all(isinstance(option, set) for option in options)
            and len(set().union(*options)) <= _MOST_SPELLINGS
        ):
            return set().union(*options)
        return _any_of(map(_as_query, options))
    if kind is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        match_info = _analyze_sequence(list(body) * max(1, min(min_repeats, 3)))
        if min_repeats == 0:
            return (
                match_info | {""}
                if max_repeats == 1 and isinstance(match_info, set)
                else ANY_TEXT
            )
        return match_info if min_repeats == max_repeats <= 3 else _as_query(match_info)
    return {""} if kind in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else ANY_TEXT


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return a query satisfied by every text containing a match of `pattern`, or `ANY_TEXT` if no trigram is required.

    The pattern is parsed by Python but executed by Java, so it must have the same semantics in both.
    """
    return _as_query(_analyze_sequence(syntax.parse(pattern)))


def min_match_length(pattern: str) -> int:
    return syntax.parse(pattern).getwidth()[0]


def _build_trie_regex(texts: list[str]) -> str:
    """Build a regex matching any of the sorted, equal-length `texts`, testing each shared prefix only once."""
    if not texts[0]:
        return ""
    by_first_char = groupby(texts, key=lambda text: text[0])
    branches = (
        f"\\x{{{ord(char):x}}}{_build_trie_regex([text[1:] for text in group])}"
        for char, group in by_first_char
    )
    return f"(?:{'|'.join(branches)})"


def bitmap_position() -> tuple[Column, Column]:
    """Return a document's posting block and bitmask. Each block covers 64 consecutive ids; a null id maps to 0."""
    id_col = F.coalesce(doc_id(), F.lit(0))
    bit_offset = id_col.bitwiseAND(63).cast("int")
    return F.shiftright(id_col, 6), F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_offset
    )


def _split_text_windows(text: Column) -> Column:
    """Split text into overlapping windows that together contain all of its trigrams.

    Splitting by byte offset avoids counting characters. A character split at a boundary decodes as U+FFFD, which
    is never queried, and appears intact in the adjacent window.
    """

    def split_bytes(content: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(content), F.lit(_WINDOW))
        size = _WINDOW + _MOST_TRIGRAM_BYTES
        return F.transform(
            starts,
            lambda start: F.make_valid_utf8(
                F.substring(content, start, size).cast("string")
            ),
        )

    return F.when(
        F.octet_length(text) > _WINDOW, evaluate_once(text.cast("binary"), split_bytes)
    ).otherwise(F.array(text))


def build_trigram_index(
    docs: DataFrame, trigram_filter: Collection[str] | None = None
) -> DataFrame:
    """Build bitmap postings: a row per ``trigram`` and id ``block``, with ``bits`` set for documents containing it.

    Persist the full index to query new patterns without rescanning the corpus. For a one-off scan, pass
    the trigrams to be queried as `trigram_filter`. Rows with the same id share a bit.
    """
    trigram_regex = (
        _build_trie_regex(sorted(trigram_filter)) if trigram_filter else "..."
    )
    trigrams = F.array_distinct(
        F.regexp_extract_all(F.lower("window"), F.lit(f"(?s)(?=({trigram_regex}))."), 1)
    )
    block, bit = bitmap_position()
    return (
        docs.select(
            block.alias("block"),
            bit.alias("bit"),
            F.explode(_split_text_windows(sanitize_text())).alias("window"),
        )
        .select("block", "bit", F.explode(trigrams).alias("trigram"))
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("bits"))
    )


def get_or_build_trigram_index(docs: DataFrame, index_dir: str) -> DataFrame:
    """Load the full trigram index for `docs` from `index_dir`, building it first if it does not exist.

    Indexes are keyed by a checksum of document ids and texts, because a stale index could miss secrets. Postings
    are sorted by trigram so that queries can skip unrelated data.
    """
    fs = FileSystemClient(docs.sparkSession)
    manifest_path = (
        f"{index_dir}/rows_{docs.agg(checksum(doc_id(), sanitize_text())).first()[0]}"
    )
    if not fs.exists(manifest_path):
        index_name = f"postings-{uuid.uuid4().hex}"
        build_trigram_index(docs).sortWithinPartitions(
            "trigram", "block"
        ).write.parquet(f"{index_dir}/{index_name}")
        fs.publish_text(manifest_path, index_name)
    return docs.sparkSession.read.parquet(f"{index_dir}/{fs.read_text(manifest_path)}")


def _build_bitmap_expr(term: str | TrigramQuery) -> Column:
    if isinstance(term, str):
        return F.bit_or(F.when(F.col("trigram") == term, F.col("bits")).otherwise(0))
    return reduce(
        lambda a, b: a.bitwiseAND(b) if term.needs_all else a.bitwiseOR(b),
        map(_build_bitmap_expr, term.terms),
    )


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``block`` that has candidates, with one bitmap column of matching documents per query name."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = index.where(F.col("trigram").isin(query_trigrams)).groupBy("block")
    blocks = postings.agg(
        *(_build_bitmap_expr(query).alias(name) for name, query in queries.items())
    )
    return blocks.where(F.exists(F.array(*queries), lambda bits: bits != 0))
