"""Tests for WARC archives. All pages, URLs and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import datetime
from email.parser import Parser
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_sorted
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    sort_rows,
    edge_case_rows,
    generate_text,
)
from wattshed.llm import warc
from wattshed.llm.queries import archived_pages
from wattshed.llm.sql import ARCHIVED_PAGES
from wattshed.llm.warc import (
    coalesce_ranges,
    index_archives,
    read_pages,
    read_records,
    write_archives,
)
from wattshed.llm.warc_records import WarcRecord
from wattshed.llm.workers import map_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 3
)


def pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def make_page_rows(*bodies):
    return [(n, f"https://example.org/{n}", body) for n, body in enumerate(bodies)]


def reference_parse_warc(file):
    """Yield each record's header fields and content block, using only the standard library."""
    remaining = gzip.decompress(file.read_bytes())
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, header_lines = header.decode().split("\r\n", 1)
        fields = Parser().parsestr(header_lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
        yield fields, remaining[:length]
        remaining = remaining[length + 4 :]


def build_raw_warc_record(record_type, block, *header_lines):
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:{record_type}",
            *header_lines,
            f"CONTENT-LENGTH:  {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_duplicates_of_at_least_100_bytes_become_revisits_of_lowest_id(
    spark, tmp_path, either_join
):
    rows = make_page_rows(
        "é" * 50,
        "x" * 99,
        "x" * 99,
        "é" * 50,
        None,
        "",
        WARC_LIKE_PAYLOAD,
        *[generate_text(0, 50)] * 300,
        WARC_LIKE_PAYLOAD,
    )
    pages(spark, rows[::-1]).repartition(3).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result = archived_pages(spark, str(tmp_path))
    assert_matches_sql(result, ARCHIVED_PAGES, str(tmp_path))
    assert collect_sorted(result.groupBy("refers_to").count()) == [
        (None, 7),
        (0, 1),
        (6, 1),
        (7, 299),
    ]


def test_edge_case_rows_round_trip(spark):
    rows = [
        (page_id, "https://example.org/", html) for page_id, html in edge_case_rows()
    ]
    result = read_pages(write_archives(pages(spark, rows)))
    assert collect_sorted(result, "page_id", "payload") == sort_rows(
        (n, (html or "").encode()) for n, _, html in rows
    )
    assert collect_sorted(
        result.where("record_type = 'revisit'"), "page_id", "refers_to"
    ) == [(None, 6)]


def test_urls_are_escaped_to_prevent_header_injection(spark):
    urls = {
        None: "about:blank",
        "": "about:blank",
        "<a b>\r\nWARC-Type: x": "%3Ca%20b%3E%0D%0AWARC-Type:%20x",
    }
    urls |= {"https://example.org/é%20 \x85": "https://example.org/é%20 \x85"}
    result = read_pages(
        write_archives(pages(spark, [(n, url, "page") for n, url in enumerate(urls)]))
    )
    assert collect_sorted(
        result.where("record_type = 'response'"), "page_id", "url"
    ) == list(enumerate(urls.values()))


def test_archives_conform_to_spec_and_reindex_identically(spark, tmp_path):
    rows = make_page_rows(*(generate_text(n % 30, 200) for n in range(40)))
    folder = tmp_path / "new crawl"
    index = write_archives(
        pages(spark, rows),
        str(folder),
        captured_at=datetime(2024, 5, 1),
        file_bytes=4000,
    )
    files = [
        list(reference_parse_warc(file)) for file in (folder / "archives").iterdir()
    ]
    assert len(files) > 5 and all(
        records[0][0]["WARC-Type"] == "warcinfo" for records in files
    )
    records_by_id = {
        fields["WARC-Record-ID"]: (fields, block)
        for records in files
        for fields, block in records[1:]
    }
    assert len(records_by_id) == len(rows)
    for fields, block in records_by_id.values():
        page_id, url, html = rows[int(fields["X-Page-ID"])]
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            url,
            "2024-05-01T00:00:00Z",
        )
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(html.encode()).hexdigest()}"
        )
        assert block.split(b"\r\n\r\n", 1)[1].decode() == (html if page_id < 30 else "")
        assert page_id < 30 or records_by_id[fields["WARC-Refers-To"]][0][
            "X-Page-ID"
        ] == str(page_id - 30)
    assert collect_sorted(
        index_archives(spark, str(folder)).where("record_type != 'warcinfo'")
    ) == collect_sorted(index)
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), str(folder))


def test_nearby_ranges_are_coalesced():
    ranges = [
        (0, 10),
        (10, 10),
        (25, 5),
        (36, 4),
        (40, 200),
        (240, 60),
        (300, 40),
        (340, 1),
    ]
    reads = coalesce_ranges(ranges, widest_gap=5, longest_read=100)
    assert [[offset for offset, _ in read] for read in reads] == [
        [0, 10, 25],
        [36],
        [40],
        [240, 300],
        [340],
    ]


def test_partition_count_depends_on_record_size_not_index_size(spark):
    entries = spark.range(4000).selectExpr(
        "'a' AS file", "id << 20 AS offset", "1 << 20 AS length", "'' AS digest"
    )
    assert (
        "32), REPARTITION_BY_NUM"
        in read_records(entries)._jdf.queryExecution().executedPlan().toString()
    )


def test_digests_are_normalized():
    digest = hashlib.sha256(b"page").digest()
    variants = [
        None,
        f"SHA-256:{digest.hex().upper()}",
        f"sha256:{base64.b32encode(digest).decode()}",
    ]
    for variant in [*variants, variants[2].rstrip("=").lower()]:
        assert (
            WarcRecord(
                {"warc-payload-digest": variant} if variant else {}, b"page"
            ).digest
            == f"sha256:{digest.hex()}"
        )
    for unknown in ("sha1:0?", "crc:abc"):
        assert WarcRecord({"warc-payload-digest": unknown}, b"page").digest == unknown


def test_only_selected_records_and_their_originals_are_decoded(spark, tmp_path):
    rows = make_page_rows(*(generate_text(n % 15, 100) for n in range(20)))
    index = write_archives(pages(spark, rows), str(tmp_path))
    for entry in index.where("page_id NOT IN (2, 7, 17)").collect():
        with Path(entry.file.removeprefix("file:")).open("r+b") as file:
            file.seek(entry.offset + 20)
            file.write(bytes(entry.length - 20))
    selected = index.where("page_id IN (7, 17)")
    assert collect_sorted(
        read_pages(index, selected.union(selected)), "page_id", "refers_to", "payload"
    ) == [
        (7, None, rows[7][2].encode()),
        (17, 2, rows[2][2].encode()),
    ]
    with pytest.raises(Exception, match=r"warc.gz at byte \d+: damaged gzip member"):
        read_records(index).collect()
    with pytest.raises(Exception, match="not the indexed one"):
        read_records(selected.withColumn("digest", F.lit("sha256:0"))).collect()


@pytest.mark.parametrize(
    ("name", "store"), [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_third_party_archives_are_indexed_and_read(spark, tmp_path, name, store):
    body = generate_text(1, 30_000).encode()
    content_type_header = "Content-Type: application/http;\r\n msgtype=response"
    digest = hashlib.sha1(body).digest()
    base32_header = f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}"
    hex_header = f"WARC-Payload-Digest: SHA-1:{digest.hex()}"
    records = [
        build_raw_warc_record(
            "request", b"GET / HTTP/1.1\r\n\r\n", "WARC-Target-URI: <http://a.example/>"
        ),
        build_raw_warc_record(
            "response",
            b"HTTP/1.0 200 OK\n\n" + body,
            "WARC-Target-URI: <http://a.example/>",
            content_type_header,
            base32_header,
        ),
        build_raw_warc_record(
            "revisit", b"", "WARC-Target-URI: http://b.example/", hex_header
        ),
        build_raw_warc_record(
            "revisit",
            b"",
            "WARC-Target-URI: http://c.example/",
            f"WARC-Payload-Digest: sha1:{'A' * 32}",
        ),
        build_raw_warc_record("response", b"", "WARC-Target-URI: http://d.example/"),
        build_raw_warc_record("revisit", b"", "WARC-Target-URI: http://e.example/"),
        build_raw_warc_record(
            "conversion", b"plain\r\n\r\ntext", "Content-Type: text/plain"
        ),
    ]
    (tmp_path / name).write_bytes(b"".join(map(store, records)))
    index = index_archives(spark, str(tmp_path))
    assert [length for _, length in collect_sorted(index, "offset", "length")] == [
        len(store(record)) for record in records
    ]
    assert collect_sorted(read_pages(index), "url", "payload") == [
        ("http://a.example/", body),
        ("http://b.example/", body),
        ("http://c.example/", None),
        ("http://d.example/", b""),
        ("http://e.example/", None),
    ]
    converted = read_records(index.where("record_type = 'conversion'")).first()
    assert (converted.fields["content-type"], converted.payload) == (
        "text/plain",
        b"plain\r\n\r\ntext",
    )


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (
            gzip.compress(build_raw_warc_record("resource", b"text"))[:-9],
            "ends within a gzip member",
        ),
        (
            gzip.compress(build_raw_warc_record("resource", b"text") * 2),
            "more than one record",
        ),
        (build_raw_warc_record("resource", b"text")[:-5], "doesn't end where"),
        (b"<html>", "no WARC header"),
    ],
    ids=["cut member", "compressed whole", "cut record", "no archive"],
)
def test_corrupt_archive_raises_with_file_name_and_offset(
    spark, tmp_path, damaged, message
):
    valid_record = build_raw_warc_record("resource", b"text")
    (tmp_path / "bad.warc").write_bytes(valid_record + damaged)
    with pytest.raises(
        Exception, match=f"bad.warc at byte {len(valid_record)}: .*{message}"
    ):
        index_archives(spark, str(tmp_path))


def test_split_indexing_rescans_only_files_with_misdetected_boundaries(
    spark, tmp_path, monkeypatch
):
    def build_resource_records(*blocks):
        return [
            build_raw_warc_record("resource", block, f"X-Page-ID: {n}")
            for n, block in enumerate(blocks)
        ]

    def track_rescans(*args):
        files = original_unproven(*args)
        rescanned.update(Path(row.file).name for row in files.collect())
        return files

    texts = [generate_text(n, 3 + 37 * n % 200).encode() for n in range(12)]
    false_boundaries = [
        gzip.compress(texts[5]),
        b"x" * 300 + b"\r\n\r\nWARC/1.1\r\nContent-Length: 999999999999999\r\n\r\n",
    ]
    records_by_file = {
        "plain.warc": build_resource_records(*texts, *false_boundaries),
        "packed.warc.gz": list(
            map(gzip.compress, build_resource_records(*texts, *false_boundaries))
        ),
        "nested.warc": build_resource_records(
            texts[0], b"".join(build_resource_records(*texts)), texts[1]
        ),
        "empty.warc": [],
    }
    expected = []
    for name, records in records_by_file.items():
        (tmp_path / name).write_bytes(b"".join(records))
        expected += [
            (name, sum(map(len, records[:n])), len(record), n)
            for n, record in enumerate(records)
        ]
    rescanned = set()
    original_unproven = warc._unproven
    monkeypatch.setattr(warc, "_unproven", track_rescans)
    for part_bytes in (97, len(records_by_file["plain.warc"][0]), 3000):
        index = index_archives(spark, str(tmp_path), part_bytes=part_bytes)
        basename_index = index.withColumn("file", F.substring_index("file", "/", -1))
        assert collect_sorted(
            basename_index, "file", "offset", "length", "page_id"
        ) == sort_rows(expected)
    assert rescanned == {"nested.warc"}


def test_split_indexing_detects_corruption_between_valid_records(spark, tmp_path):
    valid_record = gzip.compress(build_raw_warc_record("resource", b"text"))
    (tmp_path / "bad.warc.gz").write_bytes(
        valid_record * 5 + bytes(300) + valid_record * 5
    )
    with pytest.raises(
        Exception, match=f"bad.warc.gz at byte {5 * len(valid_record)}: no WARC header"
    ):
        index_archives(spark, str(tmp_path), part_bytes=len(valid_record))


def test_page_id_outside_bigint_range_is_null(spark, tmp_path):
    ids = [-(2**63), 2**63 - 1, 2**63]
    (tmp_path / "a.warc").write_bytes(
        b"".join(build_raw_warc_record("response", b"", f"X-Page-ID: {n}") for n in ids)
    )
    index = index_archives(spark, str(tmp_path))
    assert [row.page_id for row in index.orderBy("offset").collect()] == [
        *ids[:2],
        None,
    ]


def test_output_of_failed_task_attempt_is_ignored(spark, tmp_path):
    def fail_first_attempt(rows):
        yield from rows
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    rows = make_page_rows(*(f"{n} " * 200_000 for n in range(40)))
    flaky_df = map_rows(
        spark.createDataFrame(rows, PAGE_SCHEMA), fail_first_attempt, PAGE_SCHEMA
    )
    index = write_archives(flaky_df, str(tmp_path), file_bytes=1)
    assert len(list((tmp_path / "archives").iterdir())) > len(rows)
    assert collect_sorted(read_pages(index), "page_id", "payload") == [
        (n, html.encode()) for n, _, html in rows
    ]


def test_empty_input_produces_no_archives(spark, tmp_path):
    assert read_pages(write_archives(pages(spark, []), str(tmp_path))).isEmpty()
    assert index_archives(spark, str(tmp_path)).isEmpty()


def test_sample_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        archived_pages(spark, sample_folder), ARCHIVED_PAGES, sample_folder
    )
