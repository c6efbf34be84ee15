"""Credential detection and redaction in documents, using only built-in Spark functions.

Each rule's regex runs only on the candidate documents returned by the trigram index. A rule with no
required trigrams, such as a run of hexadecimal digits, falls back to a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.values import evaluate_once
from wattshed.llm.corpus import unpack_documents, sanitize_text
from wattshed.llm.trigrams import (
    ANY_TEXT,
    bitmap_position,
    build_trigram_index,
    find_candidates,
    min_match_length,
    build_trigram_query,
)
from wattshed.session import materialize_for_join


@dataclass(frozen=True)
class SecretRule:
    """Regex rule that reports leftmost non-overlapping matches whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def __post_init__(self) -> None:
        if not min_match_length(self.pattern):
            raise ValueError(f"the pattern of {self.kind} matches the empty text")


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Match a private key from its BEGIN line to its END line, regardless of content. If END is missing, match up to
# the next paragraph that starts with two words, or to the end of the text. If BEGIN is missing, match the
# Base64 before END. The search for END stops at the next BEGIN, which keeps matching linear in the text length.
_KEY_BEGIN, _KEY_END = (
    f"-----{marker} [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    for marker in ("BEGIN", "END")
)
_WITHIN_KEY = rf"(?:(?!{_KEY_BEGIN})[\s\S])*?"
_AFTER_KEY = r"(?=\n\r?\n[A-Za-z]{1,20},? [a-z]|(?![\s\S]))"
_BASE64 = r"[A-Za-z0-9+/=\r\n]"
_PRIVATE_KEY = rf"{_KEY_BEGIN}(?:{_WITHIN_KEY}{_KEY_END}|[\s\S]*?{_AFTER_KEY})|(?<!{_BASE64}){_BASE64}+{_KEY_END}"

# Rules for publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", _PRIVATE_KEY),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"(?<=:)//[^\s:/@]+:[^\s:/@]+@"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
)

RULES = GENERIC_RULES + FORMAT_RULES

_SPAN_FIELDS = ("kind", "start", "end")
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling the stride; appending to an array would be quadratic in the match count."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def inclusive_scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
        )

    return evaluate_once(numbers, inclusive_scan)


def _find_rule_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return the rule's spans, or null if nothing matches. End offsets are prefix sums of gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rule_id).alias("rule"),
                end.alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )
        if rule.min_length:
            values = F.regexp_extract_all(text, pattern, rule.group)
            spans = F.zip_with(
                spans,
                values,
                lambda span, value: F.when(F.length(value) >= rule.min_length, span),
            )
        return F.when(F.size(matches) > 0, F.array_compact(spans))

    return evaluate_once(F.regexp_extract_all(text, pattern, 0), build_spans)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans, sorted by start and then by rule order.

    Each span covers a full match, as 0-based code point offsets with an exclusive end. Spans from different
    rules may overlap. `index` is a persisted `build_trigram_index` result for the same documents; if omitted,
    the postings that the rules need are built first. Null and duplicate ids only produce extra candidates.
    Texts are never truncated, and null or empty texts get an empty array. An existing ``secrets`` column
    is replaced. Empty input returns an empty DataFrame.
    """
    return unpack_documents(
        _scan_documents(docs, rules, index), secrets=F.col("secrets")
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct, along with its ``secrets`` spans."""
    if not rules:
        raise ValueError("there must be a rule to scan for")
    queries = {
        f"rule_{rule_id}": build_trigram_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    index_queries = {
        name: query for name, query in queries.items() if query != ANY_TEXT
    }
    block, bit = bitmap_position()
    df = docs.select(F.struct("*").alias("row"), block.alias("block"), bit.alias("bit"))
    if index_queries:
        if index is None:
            index = build_trigram_index(
                docs,
                set().union(*(query.trigrams() for query in index_queries.values())),
            )
        candidates = materialize_for_join(
            find_candidates(index, index_queries), "candidates", 8 * len(index_queries)
        )
        df = df.join(candidates, "block", "left")

    rule_spans = []
    for rule_id, (name, rule) in enumerate(zip(queries, rules)):
        spans = _find_rule_spans(sanitize_text("row.text"), rule, rule_id)
        rule_spans.append(
            F.when(F.col(name).bitwiseAND(F.col("bit")) != 0, spans)
            if name in index_queries
            else spans
        )
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans))))
    secrets = F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
    )
    return df.select("row", secrets.alias("secrets"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the spans in `text` with `mask`, merging overlapping or adjacent spans.

    With starts and ends sorted separately, the text between the nth end and the next start is unmasked
    if and only if that end comes first. The text is sliced as UTF-32 for constant-time offset lookups.
    """
    starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    ends = F.array_append(spans["start"], F.length(text))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    unmasked = F.filter(
        gaps,
        lambda gap, index: (gap["length"] > 0)
        | (index == 0)
        | (index == F.size(spans)),
    )

    def slice_gap(utf32: Column, gap: Column) -> Column:
        part = F.substring(utf32, 4 * gap["start"] + 1, 4 * gap["length"])
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")

    parts = evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(unmasked, lambda gap: slice_gap(utf32, gap)),
    )
    return F.array_join(parts, mask)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets found by `scan_secrets` with `mask`, preserving all rows and columns.

    Overlapping or adjacent spans share one mask. Texts with no findings, including nulls, are unchanged.
    """

    def redact(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, _mask_spans(sanitize_text("row.text"), spans, mask)
        ).otherwise(F.col("row.text"))

    return unpack_documents(
        _scan_documents(docs, rules, index), evaluate_once(F.col("secrets"), redact)
    )
