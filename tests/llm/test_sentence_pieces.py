from __future__ import annotations

import random
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.compare import collect_sorted
from tests.llm.samples import documents, sort_rows, edge_case_rows, generate_text
from wattshed.llm import queries
from wattshed.llm.corpus import tokenizer_path
from wattshed.llm.sentence_pieces import (
    SPACE,
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
)
from wattshed.llm.viterbi import StreamingViterbi

USER_DEFINED = ("<turn>", "<turn>é", "n>ab", "abba", "b <")


def model_file() -> str:
    return tokenizer_path(queries.SENTENCEPIECE_MODEL)


@cache
def merge_model() -> tuple[SentencePieceCodec, SentencePieceProcessor]:
    return SentencePieceCodec(Path(model_file()).read_bytes()), SentencePieceProcessor(
        model_file=model_file()
    )


@cache
def unigram_model() -> tuple[SentencePieceCodec, SentencePieceProcessor]:
    """Build a synthetic unigram model whose pieces can span word boundaries."""
    rng, model = random.Random(0), ModelProto()
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for length in range(1, 5):
        for letters in product(f"ab{SPACE}", repeat=length):
            if length == 1 or rng.random() < 0.6:
                model.pieces.add(
                    piece="".join(letters), score=-rng.randrange(1000, 9000) / 1024
                )
    return SentencePieceCodec(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


@cache
def with_user_defined_pieces(
    plain_model,
) -> tuple[SentencePieceCodec, SentencePieceProcessor]:
    model = ModelProto.FromString(plain_model()[1].serialized_model_proto())
    existing_pieces = {piece.piece: piece for piece in model.pieces}
    for text in (text.replace(" ", SPACE) for text in USER_DEFINED):
        piece = existing_pieces.get(text) or model.pieces.add(piece=text)
        piece.type, piece.score = ModelProto.SentencePiece.USER_DEFINED, 0
    if plain_model is unigram_model:
        next(piece for piece in model.pieces if len(piece.piece) == 3).type = (
            ModelProto.SentencePiece.UNUSED
        )
    return SentencePieceCodec(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


def assert_same_as_library(
    codec: SentencePieceCodec, processor: SentencePieceProcessor, texts: list[str]
) -> None:
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        processor.decode(token_ids) if token_ids else ""
        for token_ids in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.text(" \n.-=etaoinsé漢", max_size=120)
        | st.text(" x", max_size=80),
        min_size=1,
    )
)
def test_bpe_model_matches_sentencepiece(texts):
    assert_same_as_library(*merge_model(), texts)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aab b?", max_size=60), min_size=1))
def test_unigram_model_matches_sentencepiece(texts):
    assert_same_as_library(*unigram_model(), texts)


@pytest.mark.parametrize("plain_model", [merge_model, unigram_model])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*USER_DEFINED, "a", "b", " ", "<tur", "turn>"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_user_defined_pieces_match_sentencepiece(plain_model, texts):
    assert_same_as_library(*with_user_defined_pieces(plain_model), texts)


def test_viterbi_handles_paths_that_converge_only_at_end_of_input():
    viterbi = StreamingViterbi(
        {"x": -1, "xa": -1, "ab": -1, "ba": -1}, by_merging=False
    )
    assert list(viterbi.segment("x" + "ab" * 40)) == ["x", *["ab"] * 40]
    assert list(viterbi.segment("x" + "ab" * 40 + "axab")) == [
        "xa",
        *["ba"] * 40,
        "x",
        "ab",
    ]


def test_viterbi_streams_pieces_with_bounded_lookahead():
    viterbi = merge_model()[0].viterbi
    text = generate_text(1, 3000).replace(" ", "")
    char_iter, emitted_chars = iter(text), 0
    for piece in viterbi.segment(char_iter):
        assert (
            len(text) - char_iter.__length_hint__() - emitted_chars
            <= 4 * viterbi.longest
        )
        emitted_chars += len(piece)
    assert emitted_chars == len(text)


def test_edge_case_rows_round_trip(spark):
    processor = merge_model()[1]
    docs = documents(spark, edge_case_rows())
    encoded_df = encode_pieces(docs, model_file())
    expected = sort_rows(
        (doc_id, processor.encode(text or ""), True)
        for doc_id, text in edge_case_rows()
    )
    assert collect_sorted(encoded_df, "doc_id", "ids", "round_trip") == expected
    decoded_df = decode_pieces(encoded_df.drop("text"), model_file())
    assert collect_sorted(decoded_df, "doc_id", "text") == sort_rows(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )
    assert encode_pieces(docs.limit(0), model_file()).collect() == []


def test_decodes_null_special_and_invalid_token_ids(spark):
    ids_df = spark.createDataFrame(
        enumerate([None, [1, 264, 2], [None, 10**6], [230]]), "n INT, ids ARRAY<INT>"
    )
    assert collect_sorted(decode_pieces(ids_df, model_file()), "n", "text") == [
        (0, ""),
        (1, "a"),
        (2, " ⁇  ⁇ "),
        (3, "�"),
    ]


def test_decoding_empty_input_returns_empty_result(spark):
    empty_df = spark.createDataFrame([], "ids ARRAY<INT>, text INT")
    decoded_df = decode_pieces(empty_df, tokenizer_path(queries.SENTENCEPIECE_MODEL))
    assert (
        decoded_df.dtypes == [("ids", "array<int>"), ("text", "string")]
        and decoded_df.isEmpty()
    )


def test_sample_matches_sentencepiece(spark, sample_folder):
    texts = (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    result = queries.sentencepiece_ids(spark, sample_folder).toArrow().sort_by("doc_id")
    assert result["ids"].to_pylist() == merge_model()[1].encode(texts)
    assert all(result["round_trip"].to_pylist())
