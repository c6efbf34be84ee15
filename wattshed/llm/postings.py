"""Per-shard inverted indexes, with posting lists in compressed blocks that can be pruned without decompression.

Documents in a shard are numbered by descending length. Each block stores its first and last document and its
maximum term frequency. Since the last document is the shortest, this gives an upper bound on every score in the
block, regardless of the corpus-wide statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattshed.llm.words import RaggedArray, sizes_to_offsets, extract_terms

BLOCK_POSTINGS = 128

# Per-document overhead added to the text size, so that shards of very short texts are also bounded.
_DOCUMENT_BYTES = 128


class TermCounts(NamedTuple):
    """Sparse term frequencies: ``terms[i]`` occurs ``counts[i]`` times in the text at index ``rows[i]``.

    `lengths` holds the total number of terms in each text.
    """

    terms: pa.DictionaryArray
    rows: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def _binary_array(ragged: RaggedArray, data_type: pa.DataType) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(ragged.bounds.astype(np.int32)),
        pa.py_buffer(ragged.values),
    ]
    return pa.Array.from_buffers(data_type, len(ragged.bounds) - 1, buffers)


def count_terms(texts: pa.Array) -> TermCounts:
    term_bytes, lengths = extract_terms(texts)
    words = _binary_array(
        RaggedArray(term_bytes, sizes_to_offsets(lengths.values)), pa.string()
    ).dictionary_encode()
    pairs, counts = np.unique(
        lengths.owners << 32 | words.indices.to_numpy(), return_counts=True
    )
    terms = pa.DictionaryArray.from_arrays(pairs.astype(np.int32), words.dictionary)
    return TermCounts(
        terms, (pairs >> 32).astype(np.int32), counts.astype(np.int32), lengths.sizes
    )


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers of up to 31 bits as varints, with seven data bits and a continuation bit per byte.

    Returns the encoded bytes and the byte width of each value.
    """
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = widths.cumsum(dtype=np.int32) - widths
    packed = np.empty(widths.sum(), np.uint8)
    while len(values):
        has_more = values > 0x7F
        packed[offsets] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        offsets = offsets[has_more] + 1
    return packed, widths


def decode_varints(packed: np.ndarray) -> np.ndarray:
    offsets = np.flatnonzero(packed <= 0x7F)
    values = packed[offsets].astype(np.int64)
    pending = np.arange(len(offsets))
    while len(pending := pending[packed[offsets[pending] - 1] > 0x7F]):
        offsets[pending] -= 1
        values[pending] = values[pending] << 7 | packed[offsets[pending]] & 0x7F
    return values


def _compress_postings(
    vocabulary: pa.Array, terms: np.ndarray, docs: np.ndarray, counts: np.ndarray
) -> dict:
    """Compress postings sorted by term and document into blocks of (document delta, term frequency) pairs."""
    list_starts = np.searchsorted(
        terms, np.arange(len(vocabulary), dtype=terms.dtype)
    ).astype(np.int32)
    starts = np.flatnonzero(
        (np.arange(len(terms), dtype=np.int32) - list_starts[terms]) % BLOCK_POSTINGS
        == 0
    )
    ends = np.append(starts[1:], len(terms))
    deltas = np.diff(docs, prepend=docs[:1])
    deltas[starts] = 0
    packed, widths = encode_varints(np.column_stack([deltas, counts]).ravel())
    sizes = np.add.reduceat(widths, 2 * starts, dtype=np.uint16)
    return {
        "term": vocabulary.take(terms[starts]),
        "n_docs": (ends - starts).astype(np.int32),
        "first_doc": docs[starts],
        "last_doc": docs[ends - 1],
        "top_count": np.maximum.reduceat(counts, starts),
        "postings": _binary_array(
            RaggedArray(packed, sizes_to_offsets(sizes)), pa.binary()
        ),
    }


def _build_inverted_index(
    ids: Sequence[pa.Array], chunks: Sequence[TermCounts]
) -> tuple[dict, dict]:
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    length_order = np.argsort(-lengths, kind="stable")
    doc_indices = np.split(
        np.argsort(length_order).astype(np.int32),
        sizes_to_offsets(list(map(len, ids)))[1:-1],
    )
    docs = np.concatenate(
        [indices[chunk.rows] for indices, chunk in zip(doc_indices, chunks)]
    )
    words = (
        pa.chunked_array([chunk.terms for chunk in chunks])
        .unify_dictionaries()
        .combine_chunks()
    )
    vocab_order = pc.sort_indices(words.dictionary)
    terms = np.argsort(vocab_order.to_numpy()).astype(np.int32)[
        words.indices.to_numpy()
    ]
    order = np.argsort(terms.astype(np.int64) << 32 | docs)
    terms = terms[order]
    docs = docs[order]
    counts = np.concatenate([chunk.counts for chunk in chunks])[order]
    nonempty_docs = length_order[: np.count_nonzero(lengths)]
    doc_metadata = {
        "doc_ids": [pa.concat_arrays(ids).take(nonempty_docs)],
        "lengths": [lengths[nonempty_docs]],
    }
    return doc_metadata, _compress_postings(
        words.dictionary.take(vocab_order), terms, docs, counts
    )


def build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[dict, dict]]:
    """Yield (document metadata, posting blocks) for roughly every `shard_bytes` of ``doc_id`` and ``text`` input.

    Documents with no terms are omitted.
    """
    while True:
        ids, chunks, size = [], [], 0
        while size < shard_bytes and (batch := next(batches, None)) is not None:
            if (chunk := count_terms(batch["text"])).lengths.any():
                # Copy the column, since a reference to it would keep the whole batch's text in memory.
                ids.append(pa.concat_arrays([batch["doc_id"]]))
                chunks.append(chunk)
                size += batch.nbytes + _DOCUMENT_BYTES * batch.num_rows
        if not chunks:
            return
        yield _build_inverted_index(ids, chunks)
