"""Licence detection by hashing canonicalized text.

Canonicalization follows the SPDX matching guidelines and removes differences that don't affect meaning: case,
punctuation, whitespace, list markers, copyright statements, equivalent spellings and the holder's name in a
BSD clause. Any other difference, even a single word, prevents a match.

Licences are often embedded in other text, such as a source file header. So in addition to the whole document,
any span of complete lines with the same prefix and length as a known licence is hashed and looked up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.values import evaluate_once
from wattshed.llm.corpus import doc_id, sanitize_text
from wattshed.llm.licence_texts import LONG_TEXT_DIGESTS, iter_licence_texts
from wattshed.llm.workers import map_rows
from wattshed.operators.lookups import lookup
from wattshed.session import materialize, materialize_for_join

# Maps word prefixes with variant spellings to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "calibre": "caliber",
    "cancell": "cancel",
    "capitalis": "capitaliz",
    "catalogue": "catalog",
    "categoris": "categoriz",
    "centre": "center",
    r"copyright\s+owner": "copyright holder",
    "emphasis": "emphasiz",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "initialis": "initializ",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "maximis": "maximiz",
    "modell": "model",
    "offence": "offense",
    "optimis": "optimiz",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "realis": "realiz",
    "recognis": "recogniz",
    "signall": "signal",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Maps the BSD clause that names the copyright holder to its generic wording.
_BEFORE_NAME = r"neither\s+the\s+name\s+of\s"
_AFTER_NAME = r"\snor\s+the\s+names\s+of\b"
_NAMED_HOLDER = {
    rf"{_BEFORE_NAME}(?:(?!{_BEFORE_NAME})[\s\S])+?{_AFTER_NAME}": (
        "neither the name of the copyright holder nor the names of"
    )
}

# Keywords that indicate licence terms rather than a holder's name, and abbreviations that can appear in a name.
TERMS_OF_USE = (
    "all rights|some rights|permission|permitted|granted|licen[cs]e[ds]?|redistributions?|released|distributed|"
    "available|spdx|this|everyone|you may|may not|must|shall|is|are|not|no|non|only|used?|prohibited|forbidden|"
    "confidential|proprietary"
)
NAME_ABBREVIATIONS = "inc|ltd|llc|co|corp|pty|pvt|gmbh|dr|prof|jr|sr|st|al"

# A copyright statement ends at the end of its line or sentence, or where licence terms begin. A full stop after a
# year, initial or abbreviation ends it only if terms follow. A trailing "All rights reserved" is a separate notice.
_COPYRIGHT_MARK = r"(?:©|\(c\) *\d{4}|\bcopyright:? *(?:©|\(c\)|\d{4}|[<\[{]))"
_TERM = rf"[ \t(](?:{TERMS_OF_USE})\b"
_SENTENCE_END = rf"(?<!\d|\b(?:\p{{L}}|{NAME_ABBREVIATIONS}))[.;!?](?=\s)|[.;!?](?=\s)(?=[^.;!?\n]*{_TERM})"
_COPYRIGHT_STATEMENT = rf"{_COPYRIGHT_MARK}[^\n]*?(?:{_SENTENCE_END}|(?={_TERM}|\n|\z))( +all rights reserved)?"

# A list marker starts a line or follows a clause. Leading with a single character class keeps the regex fast.
_LIST_MARKER = (
    r"[\n.:;](?:(?<=(\n))[^\p{L}\p{N}\n]*+| +\(?)(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?= )"
)

# Prefixes are broadcast to the executors. If there are too many, they are truncated until few enough distinct
# ones remain, which only increases the number of candidate spans to look up.
_PREFIX_BYTES = 16
_MOST_OPENINGS = 500_000


def _canonicalize_lines(text: Column) -> Column:
    """Canonicalize the text, keeping only letters, digits and line breaks."""

    def strip_copyright(text: Column) -> Column:
        has_mark = (
            text.contains("copyright") | text.contains("(c)") | text.contains("©")
        )
        return F.when(
            has_mark, F.regexp_replace(text, _COPYRIGHT_STATEMENT, "\n$1\n")
        ).otherwise(text)

    body = F.regexp_replace(
        F.concat(F.lit("\n"), evaluate_once(F.lower(text), strip_copyright)),
        _LIST_MARKER,
        "$1",
    )
    words = F.regexp_replace(
        F.replace(body, F.lit("&"), F.lit(" and ")), r"[^a-z \n\p{L}\p{N}]+", " "
    )

    def normalize_spelling(text: Column) -> Column:
        variants = EQUIVALENT_SPELLINGS | _NAMED_HOLDER
        rules = (
            (rf"(?<!\S){variant}", canonical) for variant, canonical in variants.items()
        )
        normalized = reduce(lambda acc, rule: F.regexp_replace(acc, *rule), rules, text)
        return F.when(
            text.rlike(rf"(?<!\S)(?:{'|'.join(variants)})"), normalized
        ).otherwise(text)

    return F.replace(evaluate_once(words, normalize_spelling), F.lit(" "))


def licence_digests(texts: DataFrame) -> DataFrame:
    """Build the lookup table for `scan_licences` from ``licence`` and ``text`` columns.

    Returns ``licence`` and the canonical text's ``opening`` (prefix), ``length`` in bytes and SHA-256 ``digest``.
    """
    canonical = F.replace(_canonicalize_lines(sanitize_text()), F.lit("\n")).cast(
        "binary"
    )
    return texts.select("licence", canonical.alias("text")).select(
        "licence",
        F.substring("text", 1, _PREFIX_BYTES).alias("opening"),
        F.length("text").alias("length"),
        F.sha2("text", 256).alias("digest"),
    )


def built_in_licences(spark: SparkSession) -> DataFrame:
    """Return the `licence_digests` of every licence variant in `licence_texts`."""

    def create_df(rows: Iterable[tuple], *columns: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table(dict(zip(("licence", *columns), zip(*rows))))
        )

    digests = (
        (name, prefix, *entry)
        for name, (prefix, *entries) in LONG_TEXT_DIGESTS.items()
        for entry in entries
    )
    return licence_digests(create_df(iter_licence_texts(), "text")).union(
        create_df(digests, "opening", "length", "digest")
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Return the `licence_digests` of the files in a directory, named by file (``MIT.txt`` becomes ``MIT``)."""
    name = F.regexp_replace("_metadata.file_name", r"\.txt\z", "")
    files = spark.read.text(directory, wholetext=True)
    return licence_digests(
        files.select(name.alias("licence"), F.col("value").alias("text"))
    )


def _lengths_by_prefix(
    licences: DataFrame, width: int = _PREFIX_BYTES
) -> dict[bytes, list[int]]:
    pairs = licences.select(F.substring("opening", 1, width), "length").distinct()
    if width and pairs.count() > _MOST_OPENINGS:
        return _lengths_by_prefix(licences, width // 2)
    lengths = defaultdict(list)
    for prefix, length in pairs.collect():
        lengths[bytes(prefix)].append(length)
    return dict(lengths)


def _generate_candidate_digests(
    rows: Iterator[tuple], lengths_by_prefix: Mapping[bytes, list[int]]
) -> Iterator[tuple]:
    """Yield (id, document digest, candidate digest) for each full text and each line span that may be a licence."""
    widths = set(map(len, lengths_by_prefix))
    min_width = min(widths, default=0)
    short_prefixes = {prefix[:min_width] for prefix in lengths_by_prefix}
    for document_id, lines in rows:
        text, line_offsets = lines.replace(b"\n", b""), set(
            accumulate(map(len, lines.split(b"\n")), initial=0)
        )
        spans = (
            text[start : start + length]
            for start in line_offsets
            if text[start : start + min_width] in short_prefixes
            for width in widths
            for length in lengths_by_prefix.get(text[start : start + width], ())
            if start + length in line_offsets
        )
        doc_digest = sha256(text).hexdigest()
        yield from (
            (document_id, doc_digest, digest)
            for digest in {doc_digest, *(sha256(s).hexdigest() for s in spans)}
        )


def scan_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Match each document against `licences`, which defaults to the built-in set.

    Returns ``doc_id``, ``canonical_sha256``, ``licence`` (the full-text match, or null) and ``licences``
    (the sorted matches for line spans of any length). If several licences share a canonical text, the first
    by name is reported. Text with no letters or digits never matches. Rows are deduplicated by id (including
    null) and canonical text. Null text is treated as empty, long text is hashed without truncation, and other
    columns are ignored. Empty input produces empty output.
    """
    spark = docs.sparkSession
    licences = (
        materialize(
            built_in_licences(spark) if licences is None else licences, "wordings"
        )
        .where("length > 0")
        .dropna()
    )
    broadcast_lengths = spark.sparkContext.broadcast(_lengths_by_prefix(licences))
    digests = licences.groupBy("digest").agg(F.min("licence").alias("licence"))
    digests = materialize_for_join(
        digests, "licences", F.length("digest") + F.octet_length("licence")
    )
    candidates = map_rows(
        docs.select(
            doc_id(), _canonicalize_lines(sanitize_text()).cast("binary").alias("lines")
        ),
        lambda rows: _generate_candidate_digests(rows, broadcast_lengths.value),
        "doc_id BIGINT, canonical_sha256 STRING, digest STRING",
    )
    return (
        lookup(candidates, digests, "digest")
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.max(
                F.when(F.col("digest") == F.col("canonical_sha256"), F.col("licence"))
            ).alias("licence"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
        )
    )
