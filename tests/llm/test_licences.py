from __future__ import annotations

import re
import textwrap
from pathlib import Path

import pyspark
import pytest

from tests.compare import collect_sorted
from tests.llm.samples import documents, edge_case_rows, generate_text
from wattshed.llm.corpus import read_table
from wattshed.llm.licence_texts import (
    FULL_TEXTS,
    ALL_RIGHTS_RESERVED,
    iter_licence_texts,
)
from wattshed.llm.licences import read_licences, scan_licences
from wattshed.llm.queries import document_licences

# Location and file names of the official licence texts on Debian-based systems.
SYSTEM_LICENCE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENCE_FILES = {
    "Apache-2.0": "Apache-2.0",
    "MPL-2.0": "MPL-2.0",
    "GPL-2.0-only": "GPL-2",
    "GPL-3.0-only": "GPL-3",
    "LGPL-2.1-only": "LGPL-2.1",
    "LGPL-3.0-only": "LGPL-3",
    "CC0-1.0": "CC0-1.0",
}


def commented(text: str) -> str:
    return textwrap.indent(textwrap.fill(text, 47), " * ")


def test_matches_only_equivalent_licence_wording(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    respelled_mit = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“")
    )
    renumbered_bsd = (
        bsd.replace("1.", "a)")
        .replace("2.", "(ii)")
        .replace("3.", "*")
        .replace("T HOLDER", "T\r\nOWNER")
    )
    # The copyright holders are fictional.
    cases = [
        (
            f"The MIT Licence (MIT)\n\nCopyright (c) 2031 A. Nobody\n\n{respelled_mit}",
            "MIT",
            ["MIT"],
        ),
        (f"/* © Some Firm\n{commented(mit.upper())}\n */", "MIT", ["MIT"]),
        (
            f"# (C) 1999 B. Nobody\nAll rights reserved.\n{renumbered_bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        ),
        (mit.replace("free of charge", "for a fee"), None, []),
        (f"{mit} Not for military use.", None, []),
        (
            f"{generate_text(1, 30)}\n\n{commented(FULL_TEXTS['MPL-2.0'])}\n \n{generate_text(2, 30)}",
            None,
            ["MPL-2.0"],
        ),
        (
            "Text.\nLicensed under CC BY-NC 4.0.\n// SPDX-License-Identifier: ISC",
            None,
            ["CC-BY-NC-4.0", "ISC"],
        ),
        ("This is not released under the MIT License.", None, []),
    ]
    result = scan_licences(documents(spark, enumerate(text for text, *_ in cases)))
    assert collect_sorted(result, "doc_id", "licence", "licences") == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_detects_multi_paragraph_headers_in_source_files(spark):
    def make_source_file(licence: str) -> str:
        header = "\n *\n".join(map(commented, licence.split("\n\n")))
        return f"/* Copyright 2031 Some Firm\n *\n{header}\n */\nint main() {{}}\n\n// The end"

    # The copyright holder is fictional.
    bsd = FULL_TEXTS["BSD-3-Clause"].replace("the copyright holder", "Some Firm, Ltd.")
    cases = [
        (make_source_file(FULL_TEXTS["MIT"]), ["MIT"]),
        (make_source_file(FULL_TEXTS["MIT"].replace("shall be", "need not be")), []),
        (
            make_source_file(bsd.replace("\n2.", "\n\n2.").replace("\n3.", "\n\n3.")),
            ["BSD-3-Clause"],
        ),
        (Path(pyspark.__file__).read_text(), ["Apache-2.0"]),
        ("a\n\n" * 50_000 + FULL_TEXTS["ISC"], ["ISC"]),
    ]
    result = scan_licences(documents(spark, enumerate(text for text, _ in cases)))
    assert collect_sorted(result, "doc_id", "licence", "licences") == [
        (n, None, case[1]) for n, case in enumerate(cases)
    ]


@pytest.mark.parametrize("most_openings", [10_000, 0])
def test_paragraphs_and_holder_names_have_no_length_limit(
    spark, monkeypatch, most_openings
):
    monkeypatch.setattr("wattshed.llm.licences._MOST_OPENINGS", most_openings)
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    # The copyright holders are fictional.
    cases = [
        (
            "Readme\n\n" + textwrap.fill(mit, 60).replace("\n", "\n\n") + "\nMore",
            None,
            ["MIT"],
        ),
        ("Readme\n" + "\n\n".join(mit.split()), None, ["MIT"]),
        (f"{bsd}\n{mit}", None, ["BSD-3-Clause", "MIT"]),
        (
            bsd.replace(
                "the copyright holder", "Some Firm" + ", Neither\nFish nor Fowl" * 500
            ),
            "BSD-3-Clause",
            None,
        ),
        (
            "Neither the name of this " * 20_000 + f"\n{mit}\n{bsd}",
            None,
            ["BSD-3-Clause", "MIT"],
        ),
    ]
    result = collect_sorted(
        scan_licences(documents(spark, enumerate(text for text, *_ in cases))).drop(
            "canonical_sha256"
        )
    )
    assert result == [
        (n, full_match, licences or [full_match])
        for n, (_, full_match, licences) in enumerate(cases)
    ]


def test_strips_only_the_copyright_notice(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-2-Clause"]
    # The copyright holders are fictional.
    cases = [
        ("Copyright 2020 X. Licensed under the MIT License.", "MIT", ["MIT"]),
        (
            "Copyright 2020 X. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            [ALL_RIGHTS_RESERVED],
        ),
        (
            "© 2020 Firm, Inc. All rights reserved. Released under the ISC License.",
            None,
            ["ISC", ALL_RIGHTS_RESERVED],
        ),
        (
            " ".join(f"MIT License Copyright (c) 2020 Some Body {mit}".split()),
            "MIT",
            ["MIT"],
        ),
        (
            " ".join(f"Copyright (c) 2020 Some Body. {bsd}".split()),
            "BSD-2-Clause",
            ["BSD-2-Clause"],
        ),
        (
            f"Copyright (c) 2001-2020. Dr. J. R. Body <j.body@a.example>, Firm Co. Ltd. et al.\n{mit}",
            "MIT",
            ["MIT"],
        ),
        (f"Copyright 2020 X. Not for military use.\n{mit}", None, ["MIT"]),
        (f"Copyright 2020 Some Firm. Armies excluded.\n{mit}", None, ["MIT"]),
        (f"Copyright 2020 Some Firm (no resale)\n{mit}", None, ["MIT"]),
        (
            "Copyright 2020 X. This file is not licensed under the MIT License.",
            None,
            [],
        ),
        ("copyright 2020 a. b. " * 20_000, None, []),
    ]
    result = scan_licences(documents(spark, enumerate(text for text, *_ in cases)))
    assert collect_sorted(result, "doc_id", "licence", "licences") == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_sample_matches_naive_line_lookup(spark, sample_folder):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    licence_by_text = {
        normalize(text): licence for licence, text in iter_licence_texts()
    }
    expected = []
    for doc_id, text in collect_sorted(
        read_table(spark, sample_folder, "documents"), "doc_id", "text"
    ):
        lines = (
            re.sub(r"^(Copyright|©) .*?\. ", "", line) for line in text.split("\n")
        )
        expected.append(
            (
                doc_id,
                ",".join(
                    sorted(
                        {
                            licence_by_text[line]
                            for line in map(normalize, lines)
                            if line in licence_by_text
                        }
                    )
                ),
            )
        )
    assert sum(bool(licences) for _, licences in expected) > 20
    assert (
        collect_sorted(document_licences(spark, sample_folder), "doc_id", "licences")
        == expected
    )


@pytest.mark.skipif(not SYSTEM_LICENCE_DIR.is_dir(), reason="needs the published texts")
def test_long_licences_are_matched_by_digest(spark):
    texts = {
        licence: (SYSTEM_LICENCE_DIR / name).read_text()
        for licence, name in SYSTEM_LICENCE_FILES.items()
    }
    end_marker = "END OF TERMS AND CONDITIONS"
    cases = [
        *texts.items(),
        *(
            (licence, "".join(text.partition(end_marker)[:2]).upper())
            for licence, text in texts.items()
        ),
    ]
    cases += [("Apache-2.0", texts["Apache-2.0"].partition(end_marker)[0])]
    cases += [(None, texts["Apache-2.0"].replace("irrevocable", "revocable"))]
    result = scan_licences(documents(spark, enumerate(text for _, text in cases)))
    assert collect_sorted(result, "doc_id", "licence") == list(
        enumerate(licence for licence, _ in cases)
    )
    embedded_result = scan_licences(
        documents(
            spark, enumerate(f"Readme\n\n{text}\nThe end" for text in texts.values())
        )
    )
    assert all(
        licence in row.licences and not row.licence
        for licence, row in zip(texts, sorted(embedded_result.collect()))
    )


def test_edge_case_rows_with_custom_licence_files(spark, tmp_path, either_join):
    for name, text in {
        "Own-1.0.txt": generate_text(2, 40).upper(),
        "Twin": generate_text(2, 40),
        "Blank.txt": "--",
    }.items():
        (tmp_path / name).write_text(text)
    docs = documents(spark, edge_case_rows())
    licences_df = read_licences(spark, str(tmp_path))
    result = collect_sorted(scan_licences(docs, licences_df), "doc_id", "licence")
    assert len(result) == len(set(edge_case_rows()))
    assert [row for row in result if row[1]] == [(5, "Own-1.0")]
    assert scan_licences(docs.limit(0), licences_df.limit(0)).collect() == []
