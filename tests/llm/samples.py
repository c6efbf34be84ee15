"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.settings import temporary_settings

# Names that operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row row_id text_hash digest kept block bit lines length piece slice ids score quality secrets fingerprint "
    "label licence removed_lines suspect known term shard query batch weight rank order payload size original"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic pseudo-random sentences of synthetic words."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = (
        "".join("aeiotnslrd"[int(digit)] for digit in str(word_id * word_id))
        for word_id in word_ids
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, with extra columns whose names collide with operator columns."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.withColumns(
        {
            "n_chars": F.length("text").cast("bigint"),
            **{name: F.lit("mine") for name in CONFLICTING_COLUMNS},
        }
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty, very long and non-ASCII texts, boundary ids, a duplicate row and a duplicate id."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n "),
        (4, generate_text(1, 60_000).replace(". ", ".\n")),
        (5, generate_text(2, 40)),
        (5, generate_text(2, 40)),
        (6, generate_text(3, 40)),
        (6, generate_text(4, 40)),
        (None, generate_text(5, 40)),
        (None, generate_text(3, 40)),
        (None, None),
        (-(2**63), "Ünïcödé İ 漢字かな 🙂\x00﻿  end"),
        (2**63 - 1, "x" * 70_000),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted`: ascending, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_terms(text: str | None) -> list[str]:
    """Split text on ASCII punctuation, control characters and whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable broadcast joins, as if every table exceeded the broadcast threshold."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with mock.patch("wattshed.session.MOST_BROADCAST_BYTES", -1):
            yield
