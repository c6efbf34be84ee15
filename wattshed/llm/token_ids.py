"""Encode text to the same token ids as the ``tokenizers`` library, about ten times faster for byte-level BPE."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


def _is_plain_byte_level_bpe(spec: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE fully defined by using its token ids as merge ranks."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    options = [spec.get("normalizer"), pre_tokenizer.get("add_prefix_space")]
    options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        not any(options)
        and merged_ids == sorted(merged_ids)
        and len(model["vocab"]) == 256 + len(merged_ids)
    )


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Map each token's raw bytes to its rank. The vocabulary stores space and non-printable bytes from U+0100 up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }


@lru_cache(maxsize=1)
def load_encoder(
    definition: str, special_as_text: bool = False
) -> Callable[[str], np.ndarray]:
    """Return a function that encodes a full text to token ids, given the contents of a ``tokenizers`` JSON file.

    No special tokens are added. As in ``tokenizers``, a special token that appears in the text is encoded as its id,
    unless `special_as_text` is set.
    """

    @cache
    def get_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_as_text
        return tokenizer

    def encode_with_tokenizers(text: str) -> np.ndarray:
        return np.array(
            get_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    spec = json.loads(definition)
    if not _is_plain_byte_level_bpe(spec):
        return encode_with_tokenizers
    added_tokens = [
        token
        for token in spec["added_tokens"]
        if not (special_as_text and token["special"])
    ]
    encoding = tiktoken.Encoding(
        "byte-level",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=_byte_ranks(spec["model"]["vocab"]),
        special_tokens={token["content"]: token["id"] for token in added_tokens},
    )

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million whitespace characters.
            return encode_with_tokenizers(text)

    return encode
