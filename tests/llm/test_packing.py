from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_sorted
from tests.llm.samples import documents, sort_rows, edge_case_rows
from wattshed.llm import queries
from wattshed.llm.corpus import tokenizer_path
from wattshed.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_sequences,
)
from wattshed.llm.token_ids import load_encoder

EDGE_CASE_FRAGMENTS = [" ", "  ", "\n\n", "'s", "'LL", "12", "<|endoftext|>"]


@cache
def definition(name: str = queries.PACKING_TOKENIZER) -> str:
    return Path(tokenizer_path(name)).read_text("utf-8")


library = cache(Tokenizer.from_str)


def reference_token_ids(
    text: str | None, name: str = queries.PACKING_TOKENIZER
) -> list[int]:
    return library(definition(name)).encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 0]
        start = 0
        piece_index = 0
        while start < len(ids):
            length = (len(ids) - start) % capacity or capacity
            yield doc_id, piece_index, start, length, np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start = start + length
            piece_index = piece_index + 1


def get_sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence_id, offset, length) rows, asserting that they are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return sorted(end_offsets.values())


def reference_bin_packing(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append(large_lengths.pop())
        if candidate_lengths := [
            length for length in large_lengths if bins[-1] + length <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            bins[-1] += candidate_lengths[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [used for used in bins if used + length <= capacity]:
            bins[bins.index(max(candidate_bins))] += length
        else:
            bins.append(length)
    return sorted(bins)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=60), st.integers(1, 4))
def test_plan_matches_reference_bin_packing(lengths, copies):
    lengths = lengths * copies
    placements = [
        (
            run.first_bin + i // run.per_bin,
            run.first_offset + i % run.per_bin * run.length,
            run.length,
        )
        for run in plan_sequences(Counter(lengths), 30)
        for i in range(run.end_rank - run.first_rank)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_sequence_lengths(placements) == reference_bin_packing(lengths, 30)


def test_plan_size_is_bounded_and_oversized_pieces_are_rejected():
    assert (
        len(
            plan_sequences(
                {length: 10**11 // length + length for length in range(1, 2049)}
            )
        )
        < 20_000
    )
    with pytest.raises(ValueError, match="1 to 2048"):
        plan_sequences({2049: 1})


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(max_size=8) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)
def test_fast_encoder_matches_tokenizers_library(text):
    assert load_encoder(definition())(text).tolist() == reference_token_ids(text)


def test_encoder_falls_back_to_tokenizers_library():
    padded_text = " " * 1_200_000 + "x"
    assert load_encoder(definition())(padded_text).tolist() == reference_token_ids(
        padded_text
    )
    tokenizer_name = "word_bpe_49k.json"
    assert load_encoder(definition(tokenizer_name))(
        "Two Words"
    ).tolist() == reference_token_ids("Two Words", tokenizer_name)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_special_tokens_can_be_encoded_as_plain_text(spark, name):
    (special_token_id,) = reference_token_ids("<|endoftext|>", name)
    docs = documents(spark, [(1, "a<|endoftext|>b")])
    for as_text in (False, True):
        (piece,) = tokenize_and_split(
            docs, tokenizer_path(name), special_as_text=as_text
        ).collect()
        assert (special_token_id in memoryview(piece.ids).cast("I")) != as_text


def test_edge_case_rows_are_packed_without_data_loss(spark):
    pieces_df = tokenize_and_split(
        documents(spark, edge_case_rows()),
        tokenizer_path(queries.PACKING_TOKENIZER),
        256,
    )
    packed_df = pack_pieces(pieces_df, 256)
    assert collect_sorted(packed_df, *pieces_df.columns) == sort_rows(
        expected_pieces(edge_case_rows(), 256)
    )
    assert (
        max(
            get_sequence_lengths(
                collect_sorted(packed_df, "sequence_id", "offset", "length")
            )
        )
        == 256
    )
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_packing_preserves_columns_of_any_name_and_type(spark):
    extra_columns = [
        "map('a', id) AS tags",
        "array(map(1, 2)) AS `a.b`",
        "parse_json('[1]') AS extra",
    ]
    extra_columns += [
        f"'mine' AS `{name}`"
        for name in ("row", "order", "slice", "rank", "count", "first_rank", "Offset")
    ]
    pieces_df = spark.range(5).selectExpr("id", "4 AS length", *extra_columns)
    packed_df = pack_pieces(pieces_df, capacity=8)
    assert packed_df.dtypes == [
        *pieces_df.drop("Offset").dtypes,
        ("sequence_id", "bigint"),
        ("offset", "bigint"),
    ]
    assert collect_sorted(packed_df, "id", "tags.a", "rank") == [
        (n, n, "mine") for n in range(5)
    ]
    assert collect_sorted(packed_df, "sequence_id", "offset") == [
        (0, 0),
        (0, 4),
        (1, 0),
        (1, 4),
        (2, 0),
    ]


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(spark.createDataFrame([], "doc_id LONG, length LONG, ids BINARY"))
    ).isEmpty()


def test_sample_packing_is_near_optimal(spark, sample_folder):
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    pieces = expected_pieces(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), 2048
    )
    packed_df = queries.packed_pieces(spark, sample_folder)
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert collect_sorted(packed_df, *columns) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    lengths = get_sequence_lengths(
        collect_sorted(packed_df, "sequence_id", "offset", "length")
    )
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 2048
    )
