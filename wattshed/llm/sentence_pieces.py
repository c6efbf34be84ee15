"""SentencePiece encoding and decoding of documents, for unigram and BPE models.

The ``sentencepiece`` library is only used to parse the model file and apply its normalisation rules.
Segmentation is done by `StreamingViterbi` and matches the library's output.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from wattshed.llm.corpus import sanitize_text
from wattshed.llm.lockstep import LockstepEncoder
from wattshed.llm.viterbi import BoundedCache, StreamingViterbi
from wattshed.llm.words import RaggedArray, sizes_to_offsets, raw_bytes
from wattshed.llm.workers import batched_column

SPACE = "▁"

_Piece = ModelProto.SentencePiece
# Score bonus per byte after the first for user-defined pieces in a unigram model, matching SentencePiece.
_USER_DEFINED_BONUS = 0.1


class SentencePieceCodec:
    """Batch encoder and decoder for a serialised SentencePiece model."""

    def __init__(self, content: bytes):
        model = ModelProto.FromString(content)
        model_type = model.trainer_spec.model_type
        pieces = list(model.pieces)
        if model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("only unigram and BPE models are supported")
        is_bpe = model_type == TrainerSpec.BPE
        if is_bpe and any(piece.type == _Piece.UNUSED for piece in pieces):
            raise ValueError("BPE models with unused pieces are not supported")
        scores = {
            piece.piece: piece.score for piece in pieces if piece.type == _Piece.NORMAL
        }
        user_defined = {
            piece.piece for piece in pieces if piece.type == _Piece.USER_DEFINED
        }
        # BPE splits out user-defined pieces before merging. Unigram treats them as high-scoring candidates.
        self._cut_out = None
        if user_defined and is_bpe:
            self._cut_out = re.compile(
                "|".join(map(re.escape, sorted(user_defined, key=len, reverse=True)))
            )
        else:
            scores |= {
                piece: _USER_DEFINED_BONUS * (len(piece.encode()) - 1)
                for piece in user_defined
            }
        self.viterbi = StreamingViterbi(scores, is_bpe)
        self._normalize = SentencePieceProcessor(model_proto=content).normalize
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._spans_words = any(SPACE in piece.lstrip(SPACE) for piece in scores)
        self._unknown = next(
            piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.type == _Piece.UNKNOWN
        )

        packed_ids = {
            piece.piece: piece_id.to_bytes(4, "little")
            for piece_id, piece in enumerate(pieces)
        }
        byte_fallback = model.trainer_spec.byte_fallback
        packed_unk = packed_ids[pieces[self._unknown].piece]

        def encode_piece(utf32: bytes) -> bytes:
            piece = utf32.decode("utf-32-le")
            if piece in scores or piece in user_defined:
                return packed_ids[piece]
            return (
                b"".join(packed_ids[f"<0x{byte:02X}>"] for byte in piece.encode())
                if byte_fallback
                else packed_unk
            )

        def get_surface_form(piece: _Piece) -> bytes:
            if piece.type == _Piece.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            special_surfaces = {
                _Piece.CONTROL: "",
                _Piece.UNKNOWN: model.trainer_spec.unk_surface,
            }
            return special_surfaces.get(piece.type, piece.piece).encode()

        self._piece_ids = BoundedCache(encode_piece, 2 * len(pieces) + 10_000)
        self._lockstep = LockstepEncoder(self.viterbi)
        self._surfaces = pa.array(map(get_surface_form, pieces), pa.binary())

    def _piece_starts(
        self, text: str, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the start position of each piece in concatenated normalised texts delimited by `offsets`."""
        # If no piece crosses a word boundary, all Viterbi paths converge there.
        is_boundary = np.zeros(len(code_points) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (code_points[1:] == ord(SPACE)) & (
                code_points[:-1] != ord(SPACE)
            )
        is_boundary[offsets] = True
        inside_user_piece = np.zeros(len(code_points), bool)
        if self._cut_out:
            for match in (
                match
                for span in pairwise(offsets)
                for match in self._cut_out.finditer(text, *span)
            ):
                start, end = match.span()
                is_boundary[start : end + 1] = inside_user_piece[start + 1 : end] = True
        starts = self._lockstep.piece_starts(
            text, code_points, np.flatnonzero(is_boundary)
        )
        return starts[~inside_user_piece[starts]]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = list(map(self._normalize, texts.to_pylist()))
        text = "".join(normalized)
        offsets = sizes_to_offsets(list(map(len, normalized)))
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        starts = self._piece_starts(text, code_points, offsets)
        buffers = [
            None,
            pa.py_buffer(4 * np.append(starts, len(code_points))),
            pa.py_buffer(code_points),
        ]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        dictionary_ids = pa.array(
            [self._piece_ids[piece] for piece in pieces.dictionary.to_pylist()],
            pa.binary(),
        )
        packed_ids = raw_bytes(dictionary_ids.take(pieces.indices))
        ids = RaggedArray(
            packed_ids.values.view("<i4"),
            packed_ids.bounds[np.searchsorted(starts, offsets)] // 4,
        )
        # Collapse consecutive unknown tokens into a single id.
        is_repeated_unk = np.zeros(len(ids.values) + 1, bool)
        is_repeated_unk[1:-1] = (ids.values[1:] == self._unknown) & (
            ids.values[:-1] == self._unknown
        )
        is_repeated_unk[ids.bounds] = False
        ids = ids.where(~is_repeated_unk[:-1]) if is_repeated_unk.any() else ids
        return pa.ListArray.from_arrays(ids.bounds.astype(np.int32), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self._surfaces)), self._unknown, ids)
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        prefix = SPACE if self._adds_space else ""
        texts = (
            raw.decode(errors="replace").removeprefix(prefix).replace(SPACE, " ")
            for raw in joined.to_pylist()
        )
        return pa.array(texts, pa.string())

    def encode_and_verify(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(self.decode(ids), texts)], ["ids", "round_trip"]
        )


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> SentencePieceCodec:
    return SentencePieceCodec(content)


def _apply_codec(
    df: DataFrame, model_file: str, method: Callable, return_type: str, column: Column
) -> Column:
    content = Path(model_file).read_bytes()
    _load_codec(content)
    model = df.sparkSession.sparkContext.broadcast(content)
    return batched_column(
        df.sparkSession,
        lambda values: method(_load_codec(model.value), values),
        return_type,
        column,
    )


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add the token ``ids`` of each full text, and a ``round_trip`` flag for whether they decode back to it.

    No BOS or EOS token is added, and null or empty texts have no ids. The round trip fails if normalisation
    changes the text, a character is out of vocabulary, or the text contains a literal `SPACE`. Rows are encoded
    independently, including duplicates. Existing ``ids`` and ``round_trip`` columns are replaced. Empty input
    returns an empty DataFrame.
    """
    result = _apply_codec(
        docs,
        model_file,
        SentencePieceCodec.encode_and_verify,
        "ids ARRAY<INT>, round_trip BOOLEAN",
        sanitize_text(),
    )
    return docs.withColumn("ids", result).withColumns(
        {"round_trip": F.col("ids.round_trip"), "ids": F.col("ids.ids")}
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's token ``ids`` into a ``text`` column.

    Null arrays and control ids decode to an empty string, null and unknown ids to the model's ``unk_surface``,
    and invalid UTF-8 to the replacement character. Arrays of any length are decoded independently, including
    duplicates. An existing ``text`` column is replaced. Empty input returns an empty DataFrame.
    """
    return df.withColumn(
        "text",
        _apply_codec(df, model_file, SentencePieceCodec.decode, "string", F.col("ids")),
    )
