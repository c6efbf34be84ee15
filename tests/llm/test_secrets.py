from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted
from tests.llm.samples import documents, sort_rows, edge_case_rows
from wattshed.llm import queries, trigrams
from wattshed.llm.secrets import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from wattshed.llm.trigrams import (
    ANY_TEXT,
    build_trigram_index,
    find_candidates,
    build_trigram_query,
)

# All credentials in this file are synthetic test data.
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        " ",
        "\n",
        "é🙂",
        "﻿",
        "short",
    ),
    *(
        "AKIA",
        "Q" * 14,
        "0123456789abcdef",
        "0123456789abcde",
        "ghp_" + "x" * 36,
        "db://me:madeup@host",
    ),
]


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    spans += [
        (rule.kind, *m.span())
        for rule in FORMAT_RULES
        for m in re.finditer(rule.pattern, text, re.ASCII)
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_redact(text: str | None) -> str | None:
    masked_positions = {
        pos
        for _, start, end in reference_secret_spans(text or "")
        for pos in range(start, end)
    }
    return text and re.sub(
        "█+",
        "█",
        "".join(
            "█" if pos in masked_positions else char for pos, char in enumerate(text)
        ),
    )


def holds(term, text: str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        holds(subterm, text) for subterm in term.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [*(rule.pattern for rule in RULES[:4]), r"a(bc|d)?e[fg]{2}(hij)*k+\blm|x[^y]zz{4}"],
)
@settings(deadline=None, max_examples=30)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert holds(
        build_trigram_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))),
    )


def test_queries_contain_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert build_trigram_query("api_?key").trigrams() == {
        "api",
        "pi_",
        "i_k",
        "_ke",
        "pik",
        "ike",
        "key",
    }
    assert (
        build_trigram_query("[0-9a-f]{16,}")
        == build_trigram_query("abc|x")
        == build_trigram_query("(abc)*d")
        == ANY_TEXT
    )
    with pytest.raises(ValueError, match="empty text"):
        SecretRule("loose", "a*")


def test_edge_cases_and_texts_with_many_secrets_match_brute_force(spark, either_join):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))))
        for doc_id in range(-70, 300)
    ]
    rows += [
        *edge_case_rows(),
        (None, "token=secret = abcdefghijklmnop"),
        (7, "é token=0123456789abcdef " * 12_000),
    ]
    docs = documents(spark, rows)
    findings = [
        (row.doc_id, list(map(tuple, row.secrets)))
        for row in scan_secrets(docs).collect()
    ]
    assert sort_rows(findings) == sort_rows(
        (doc_id, reference_secret_spans(text or "")) for doc_id, text in rows
    )
    redacted_df = redact_secrets(docs, mask="█")
    assert redacted_df.columns == docs.columns
    expected = sort_rows(
        (doc_id, reference_redact(text), len(reference_redact(text) or ""), "mine")
        for doc_id, text in rows
    )
    assert (
        collect_sorted(redacted_df, "doc_id", "text", "n_chars", "secrets") == expected
    )


def test_private_keys_are_fully_redacted(spark):
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    body = "bWFkZSB1cA+/" * 5 + "\n" + "bWFkZSB1cA+/" * 5 + "\nQQ=="
    encrypted = f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{body}"
    armoured = f"{begin}\nComment: made up\n\n{body}\n=AAAA\n{end}".replace(
        "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"
    )
    cases = {
        f"Key:\n{begin}\n{body}\n{end}\nDone.": "Key:\n█\nDone.",
        f"Key:\n{encrypted}\n{end}\nDone.": "Key:\n█\nDone.",
        f'"{encrypted}\n{end}"'.replace("\n", "\\n"): '"█"',
        f"{encrypted}\n\nA page break\n\n{body}\n{end} and {armoured}!": "█ and █!",
        f"Cut off:\n{encrypted[:-30]}": "Cut off:\n█",
        f"> {encrypted}".replace("\n", "\n\n> "): "> █",
        f"{encrypted} [...]\n\nThen the text goes on.\n{encrypted}\n{end}.": "█\n\nThen the text goes on.\n█.",
        f"The start is lost: {body[7:]}\n{end}\nDone.": "The start is lost: █\nDone.",
        f"-----BEGIN PUBLIC KEY-----\n{body}\n-----END PUBLIC KEY-----": None,
        f"{begin}\n\nNo end here. " * 20_000
        + "A" * 500_000: "█\n\nNo end here. " * 20_000
        + "A" * 500_000,
        f"{begin}\n{body * 10_000}\n{end}": "█",
    }
    redacted_df = redact_secrets(documents(spark, enumerate(cases)), mask="█")
    assert collect_sorted(redacted_df, "doc_id", "text") == list(
        enumerate(after or before for before, after in cases.items())
    )


def test_column_resolution_is_case_insensitive(spark):
    docs = spark.createDataFrame(
        [(1, "a token = madeupmadeup", 22)], "Doc_ID INT, Text STRING, N_Chars INT"
    )
    assert redact_secrets(docs).first().asDict() == {
        "Doc_ID": 1,
        "Text": "a [REDACTED]",
        "N_Chars": 12,
    }


def test_redacts_long_text_with_mixed_letters_and_emoji(spark):
    text = "word 🙂 " * 60_000
    docs = documents(spark, [(1, f"{text}token = madeupmadeup")])
    assert collect_sorted(redact_secrets(docs), "text") == [(f"{text}[REDACTED]",)]


def test_indexes_trigrams_across_window_boundaries(spark, monkeypatch):
    monkeypatch.setattr(trigrams, "_WINDOW", 5)
    text = "".join(random.Random(0).choices("abé漢🙂🙃🚀", k=300))
    indexed = {
        trigram
        for (trigram,) in collect_sorted(
            build_trigram_index(documents(spark, [(0, text)])), "trigram"
        )
    }
    assert {trigram for trigram in indexed if "\ufffd" not in trigram} == {
        text[n : n + 3] for n in range(298)
    }


def test_existing_index_supports_new_rules_without_python_udfs(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(trigrams, "_WINDOW", 4)
    docs = documents(
        spark, [(0, "a 🙂PIN-1234"), (1, "in- pin"), (2, "pin"), (64, "none")]
    )
    index = build_trigram_index(docs)
    assert collect_sorted(
        find_candidates(index, {"pin": build_trigram_query(r"PIN-\d+")})
    ) == [(0, 0b011)]
    findings_df = scan_secrets(docs, [SecretRule("pin", r"PIN-\d+")], index).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert collect_sorted(findings_df) == [(0, "pin", 3, 11)]
    index.explain()
    findings_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_persisted_index_is_reused_until_text_changes(spark, tmp_path):
    def scan(name, *texts):
        documents(spark, enumerate(texts)).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        findings_df = queries.secret_findings(
            spark, str(tmp_path / name), str(tmp_path / "index")
        )
        return collect_sorted(findings_df, "doc_id", "n_assign"), len(
            list((tmp_path / "index").glob("postings-*"))
        )

    secret = "token = madeupmadeup"
    assert (
        scan("first", secret, "clean")
        == scan("same", secret, "clean")
        == ([(0, 1), (1, 0)], 1)
    )
    assert scan("changed", "clean", secret) == ([(0, 0), (1, 1)], 2)


def test_sample_matches_brute_force(spark, sample_folder):
    expected = []
    for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist():
        spans = reference_secret_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted(queries.secret_findings(spark, sample_folder)) == sorted(
        expected
    )
