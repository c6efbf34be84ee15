"""Write web pages to WARC archives and read selected records back using a byte-range index.

The *index* is a regular table with each record's ``file``, ``offset``, ``length``, ``url`` and ``digest``.
Filter or join it to select records before any archive is opened. The selected byte ranges are then sorted,
and nearby ranges are coalesced into a single read.

Executors access the archives through Arrow filesystems: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import io
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.files import FileSystemClient
from wattshed.functions.times import as_utc
from wattshed.llm.corpus import sanitize_text
from wattshed.llm.warc_records import (
    WarcRecord,
    WarcError,
    decode_record,
    encode_record,
    guess_records,
    scan_records,
)
from wattshed.llm.workers import SLICE_BYTES, map_rows
from wattshed.operators.lookups import lookup
from wattshed.operators.versions import first_per_key
from wattshed.session import (
    materialize,
    materialize_for_join,
    new_scratch_path,
    write_and_read,
)

# Roll over to a new archive at about this size, as the WARC standard recommends.
FILE_BYTES = 1 << 30

# Size of the byte ranges assigned to tasks, and the approximate maximum input size per task.
STRETCH_BYTES = 8 << 20
TASK_BYTES = 128 << 20

# Maximum gap between records and maximum total size of a coalesced read, in bytes.
WIDEST_GAP = 64 << 10
LONGEST_READ = 8 << 20

_DESCRIPTION = "record_type STRING, page_id BIGINT, url STRING, digest STRING"
INDEX_SCHEMA = f"file STRING, offset BIGINT, length BIGINT, {_DESCRIPTION}"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NO_URL = "about:blank"
_NOT_IN_URL = re.compile(r"[\x00-\x20\x7f<>]")


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def _encode_target_uri(url: str) -> str:
    return _NOT_IN_URL.sub(lambda match: quote(match[0]), url) or _NO_URL


def _extract_metadata(record: WarcRecord) -> tuple:
    """Return a record's values for the `_DESCRIPTION` columns."""
    page_id = record.fields.get("x-page-id", "")
    url = record.fields.get("warc-target-uri")
    page_id = (
        int(page_id)
        if re.fullmatch(r"-?\d{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
        else None
    )
    return (
        record.fields.get("warc-type"),
        page_id,
        url and url.strip("<>"),
        record.digest,
    )


@dataclass(frozen=True)
class _ArchiveWriter:
    """Writes each partition to its own archive files and yields an index entry per page."""

    folder: str
    date: str
    file_bytes: int
    crawl: uuid.UUID

    def __call__(self, pages: Iterator[tuple]) -> Iterator[tuple]:
        for first_page in pages:
            name = f"{uuid.uuid4().hex}.warc.gz"
            filesystem, path = _locate(f"{self.folder}/{name}")
            with filesystem.open_output_stream(
                f"{path}.open", compression=None, buffer_size=1 << 20
            ) as stream:
                offset = stream.write(self._file_record(name))
                for page in chain([first_page], pages):
                    record, metadata = self._page_record(*page)
                    yield f"{self.folder}/{name}", offset, len(record), *metadata
                    offset += stream.write(record)
                    if offset >= self.file_bytes:
                        break
            filesystem.move(f"{path}.open", path)

    def _record_id(self, *key_parts: object) -> str:
        return f"<{uuid.uuid5(self.crawl, repr(key_parts)).urn}>"

    def _file_record(self, name: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self._record_id(name),
            "WARC-Date": self.date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        return encode_record(
            fields, b"software: wattshed\r\nformat: WARC File Format 1.1\r\n"
        )

    def _page_record(
        self,
        page_id: int | None,
        url: str,
        digest: str,
        size: int,
        payload: bytes | None,
        original: dict | None,
    ) -> tuple[bytes, tuple]:
        record_type = "revisit" if original else "response"
        target_uri = _encode_target_uri(url)
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(page_id, url, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": target_uri,
            "WARC-Payload-Digest": digest,
            "X-Page-ID": page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        if original:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(
                    original["page_id"], original["url"], digest
                ),
                "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
                "WARC-Refers-To-Date": self.date,
                "WARC-Truncated": "length",
            }
        return encode_record(fields, _HTTP_HEAD % size + (payload or b"")), (
            record_type,
            page_id,
            target_uri,
            digest,
        )


def write_archives(
    pages: DataFrame,
    output_dir: str | None = None,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new `output_dir` and return the index.

    The payload is the full page in UTF-8, or empty for null HTML. Payloads of at least `min_revisit_bytes` are
    deduplicated: the lowest ID becomes a ``response`` and the rest become ``revisit`` records with no body. Ties
    are broken by URL, and null IDs sort last. Duplicate rows produce identical records. A null or empty URL becomes
    ``about:blank``, and control characters, spaces and angle brackets in URLs are percent-encoded. Other columns
    are ignored, and empty input produces no archives.

    Output goes to the ``archives`` and ``index`` subdirectories, in scratch space by default. Each task attempt
    writes its own files and only indexed files are valid output, so the write tolerates executor loss. Always
    distribute the archives with their index, because failed attempts leave orphaned files in the same directory.
    """
    fs_client = FileSystemClient(pages.sparkSession)
    output_dir = (output_dir or new_scratch_path(pages.sparkSession, "warc")).rstrip(
        "/"
    )
    if fs_client.names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        sanitize_text("url"),
        F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("digest"),
        F.octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    sort_key = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    by_digest = hashed_pages.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    originals = (
        by_digest.agg(F.min(sort_key).alias("original"), F.count("*").alias("count"))
        .where("count > 1")
        .drop("count")
    )
    originals = materialize_for_join(
        originals, "originals", F.length("digest") + F.octet_length("original.url")
    )
    is_revisit = F.coalesce(sort_key > F.col("original"), F.lit(False))
    records = lookup(hashed_pages, originals, "digest").withColumns(
        {
            "payload": F.when(~is_revisit, F.col("payload")),
            "original": F.when(is_revisit, F.col("original")),
        }
    )
    fs_client.make_folder(f"{output_dir}/archives")
    date = (
        as_utc(captured_at or datetime.now(timezone.utc)).isoformat(timespec="seconds")
        + "Z"
    )
    writer = _ArchiveWriter(
        fs_client.qualified(f"{output_dir}/archives"), date, file_bytes, uuid.uuid4()
    )
    return write_and_read(
        map_rows(records, writer, INDEX_SCHEMA), f"{output_dir}/index"
    )


def _index_splits(
    splits: DataFrame, scan: Callable[[io.BufferedReader, int, int], Iterator[tuple]]
) -> DataFrame:
    """Run `scan` on each (``file``, ``start``, ``length``) split and return index entries tagged with its start."""

    def index_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file, start, length in rows:
            filesystem, path = _locate(file)
            with filesystem.open_input_file(path) as source:
                # The large inner buffer reduces storage requests; the small outer one keeps per-record copies cheap.
                stream = io.BufferedReader(io.BufferedReader(source, LONGEST_READ))
                try:
                    for *byte_range, record in scan(stream, start, start + length):
                        yield file, *byte_range, *_extract_metadata(record), start
                except WarcError as error:
                    raise WarcError(f"{file} {error}") from error

    repartitioned = splits.select("file", "start", "length").repartition(
        _estimate_read_partitions(splits)
    )
    return map_rows(repartitioned, index_partition, f"{INDEX_SCHEMA}, start BIGINT")


def _unproven(files: DataFrame, guessed: DataFrame) -> DataFrame:
    """Return the files that their speculatively scanned records do not cover contiguously from start to end."""
    split_ranges = guessed.groupBy("file", "start").agg(
        F.min("offset").alias("low"),
        F.max(F.col("offset") + F.col("length")).alias("high"),
    )
    previous_end = F.lag("high", 1, 0).over(Window.partitionBy("file").orderBy("start"))
    by_file = split_ranges.withColumn("follows", F.col("low") == previous_end).groupBy(
        "file"
    )
    verified = by_file.agg(
        F.bool_and("follows").alias("is_whole"), F.max("high").alias("length")
    ).where("is_whole")
    return files.join(verified, ["file", "length"], "left_anti")


def index_archives(
    spark: SparkSession,
    archives: str,
    index_folder: str | None = None,
    part_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Index every record in the ``.warc`` and ``.warc.gz`` files under a directory, including third-party archives.

    Files are divided into splits of `part_bytes`, each scanned speculatively from its first apparent record
    boundary. The results are accepted if the records from all splits cover the file exactly. Any other file, such
    as one with an archive nested in a payload, is rescanned sequentially in a single task, so the index does not
    depend on the split size.

    A corrupt file fails the job with its name and the byte offset, and an empty file produces no entries. The index
    is written to a new `index_folder`, or to scratch space by default.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = (
        reader.load(archives)
        .where("length > 0")
        .selectExpr("path AS file", "0L AS start", "length")
    )
    splits = files.withColumn(
        "start", F.explode(F.sequence("start", F.col("length") - 1, F.lit(part_bytes)))
    )
    splits = splits.withColumn(
        "length", F.least(F.col("length") - F.col("start"), F.lit(part_bytes))
    )
    candidates = materialize(_index_splits(splits, guess_records), "warc-parts")
    unverified = materialize_for_join(
        _unproven(files, candidates), "warc-files", F.octet_length("file")
    )
    rescanned = _index_splits(
        unverified, lambda stream, start, end: scan_records(stream, end)
    )
    index = (
        lookup(candidates, unverified.select("file"), "file", "left_anti")
        .unionByName(rescanned)
        .drop("start")
    )
    return write_and_read(index, index_folder or new_scratch_path(spark, "warc-index"))


def coalesce_ranges(
    entries: Iterable[tuple], widest_gap: int, longest_read: int
) -> Iterator[list[tuple]]:
    """Group ``(offset, length, ...)`` entries, sorted by offset, so that each group can be fetched in one read."""
    group: list[tuple] = []
    for entry in entries:
        offset, length = entry[:2]
        if group and (
            offset - sum(group[-1][:2]) > widest_gap
            or offset + length - group[0][0] > longest_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _estimate_read_partitions(entries: DataFrame) -> int:
    """Estimate the partition count from record sizes, since Spark would use the much smaller index entry sizes."""
    total_bytes = entries.agg(F.sum("length")).first()[0] or 1
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        max(total_bytes / TASK_BYTES, min(total_bytes / SLICE_BYTES, 2 * parallelism))
    )


def read_records(
    entries: DataFrame, widest_gap: int = WIDEST_GAP, longest_read: int = LONGEST_READ
) -> DataFrame:
    """Fetch the records referenced by index entries, deduplicating repeated entries.

    Returns the `INDEX_SCHEMA` columns with metadata parsed from the record itself, its header ``fields`` keyed by
    lowercase name, and its ``payload`` (empty for a revisit). Entries with a null file, offset or length are
    skipped, and other columns are ignored. A corrupt record or a digest mismatch with its entry fails the job.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file, file_rows in groupby(rows, itemgetter(0)):
            filesystem, path = _locate(file)
            with filesystem.open_input_file(path) as source:
                for group in coalesce_ranges(
                    (row[1:] for row, _ in groupby(file_rows)), widest_gap, longest_read
                ):
                    start = group[0][0]
                    content = source.read_at(sum(group[-1][:2]) - start, start)
                    for offset, length, digest in group:
                        try:
                            record = decode_record(
                                content[offset - start : offset - start + length]
                            )
                            if digest not in (None, record.digest):
                                raise WarcError(
                                    "the record's digest is not the indexed one"
                                )
                        except WarcError as error:
                            raise WarcError(
                                f"{file} at byte {offset}: {error}"
                            ) from error
                        yield file, offset, length, *_extract_metadata(
                            record
                        ), record.fields, record.payload

    ranges = entries.select("file", "offset", "length", "digest").dropna(
        subset=["file", "offset", "length"]
    )
    repartitioned = ranges.repartition(
        _estimate_read_partitions(ranges),
        "file",
        F.floor(F.col("offset") / STRETCH_BYTES),
    )
    sorted_ranges = repartitioned.sortWithinPartitions(*ranges.columns)
    return map_rows(
        sorted_ranges,
        read_partition,
        f"{INDEX_SCHEMA}, fields MAP<STRING, STRING>, payload BINARY",
    )


def _has_record_type(record_type: str) -> Column:
    return F.col("record_type") == record_type


def read_pages(index: DataFrame, selected: DataFrame | None = None) -> DataFrame:
    """Read the responses and revisits in the `selected` index rows (all by default) with their full payloads.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``. A revisit resolves to the first
    response with the same digest in the full index, which supplies its payload and the page ID in ``refers_to``;
    both are null if there is no match. That response is fetched once for all revisits that reference it. Otherwise
    behaves like `read_records`.
    """
    selected = index if selected is None else selected
    page_columns = ["page_id", "url", "record_type"]
    revisits = selected.where(_has_record_type("revisit"))
    referenced = lookup(
        index.where(_has_record_type("response")),
        revisits.select("digest").distinct(),
        "digest",
        "left_semi",
    )
    referenced = first_per_key(
        referenced, ["digest"], [F.asc_nulls_last("page_id"), "file", "offset"]
    )
    originals = read_records(referenced).select(
        "digest", F.col("page_id").alias("refers_to"), "payload"
    )
    originals = materialize_for_join(
        originals, "payloads", F.length("digest") + F.length("payload")
    )
    resolved = lookup(
        read_records(revisits).select(*page_columns, "digest"), originals, "digest"
    ).drop("digest")
    responses = read_records(selected.where(_has_record_type("response"))).select(
        *page_columns, "payload"
    )
    return resolved.unionByName(responses, allowMissingColumns=True)
