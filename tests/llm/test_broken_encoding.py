from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted
from tests.llm.test_empty_tables import QUERIES
from wattshed.llm.chat import format_chats
from wattshed.llm.corpus import read_table
from wattshed.llm.fingerprints import add_fingerprints, build_lexicon
from wattshed.llm.queries import archived_pages, benchmark_matches
from wattshed.llm.secrets import redact_secrets

# The corrupted texts and the credential are synthetic test data.
INVALID_UTF8_SAMPLES = [
    b"ab \xff\xfe cd \xe2\x82 token = madeupmadeup \xe2\x82",
    b"caf\xe9 au lait",
    b"\xf0",
    b"sound",
]


def redacted(spark, folder):
    return redact_secrets(read_table(spark, folder, "documents"))


def fingerprinted(spark, folder):
    docs = read_table(spark, folder, "documents")
    return add_fingerprints(docs, build_lexicon(docs))


def formatted(spark, folder):
    docs = read_table(spark, folder, "documents")
    return format_chats(
        docs.selectExpr("doc_id AS conv_id", "0 AS turn", "text AS role", "text")
    )


@pytest.mark.parametrize(
    "query",
    [*QUERIES, archived_pages, benchmark_matches, redacted, fingerprinted, formatted],
)
def test_invalid_utf8_is_read_as_replacement_character(spark, tmp_path, query):
    def run_query(name: str, texts: pa.Array) -> list[tuple]:
        (folder := tmp_path / name).mkdir()
        pq.write_table(
            pa.table({"doc_id": range(len(texts)), "text": texts}),
            folder / "documents.parquet",
        )
        pq.write_table(
            pa.table({"item_id": range(len(texts)), "text": texts}),
            folder / "benchmark.parquet",
        )
        pq.write_table(
            pa.table({"page_id": range(len(texts)), "url": texts, "html": texts}),
            folder / "pages.parquet",
        )
        pq.write_table(
            pa.table({"doc_id": [0, 1], "quality": [0, 1]}), folder / "labels.parquet"
        )
        return collect_sorted(query(spark, str(folder)))

    sanitized_texts = pa.array(
        text.decode(errors="replace") for text in INVALID_UTF8_SAMPLES
    )
    assert run_query(
        "broken", pa.array(INVALID_UTF8_SAMPLES).view(pa.string())
    ) == run_query("mended", sanitized_texts)
