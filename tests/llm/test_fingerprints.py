from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from tests.compare import collect_sorted
from tests.llm.samples import documents, edge_case_rows, reference_terms, generate_text
from wattshed.llm import fingerprints
from wattshed.llm.corpus import read_table
from wattshed.llm.fingerprints import (
    add_fingerprints,
    build_lexicon,
    estimate_jaccard_similarity,
)
from wattshed.llm.words import mix64, hash_words


def reference_fingerprints(texts, idf_band):
    """Compute I-Match fingerprints with Python sets, reusing only the production term hash and 64-bit mixer."""
    term_sets = [
        set(reference_terms(pc.utf8_lower(text or "").as_py())) for text in texts
    ]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    lexicon = [
        term
        for term, count in doc_freqs.items()
        if idf_band[0] <= math.log(len(texts) / count) <= idf_band[1]
    ]
    term_hashes = dict(
        zip(
            lexicon,
            (hash_words(pa.array(lexicon, pa.string()))[0].values >> 24).tolist(),
        )
    )
    subsets = [set(lexicon)]
    for draw in range(1, fingerprints.DRAWS + 1):
        salted_hashes = mix64(
            np.array(list(term_hashes.values()), np.uint64) + (draw << 40)
        ).tolist()
        for level in range(fingerprints.SUBSETS_PER_DRAW):
            subsets.append(
                {
                    term
                    for term, salted_hash in zip(lexicon, salted_hashes)
                    if salted_hash % 2 ** (level + 1) == 2**level
                }
            )

    def compute_digest(terms):
        content = b"".join(
            term_hash.to_bytes(8, "little")
            for term_hash in sorted(map(term_hashes.get, terms))
        )
        return xxh3_64_hexdigest(content) if terms else ""

    return [
        ":".join(compute_digest(terms & subset) for subset in subsets)
        for terms in term_sets
    ]


def test_sample_matches_reference_implementation(spark, sample_folder):
    docs = read_table(spark, sample_folder, "documents")
    texts, actual = zip(
        *collect_sorted(
            add_fingerprints(docs, build_lexicon(docs)), "text", "fingerprint"
        )
    )
    assert list(actual) == reference_fingerprints(texts, fingerprints.IDF_BAND)


@pytest.mark.parametrize("count", [0, 1, 4, 5])
def test_same_lexicon_terms_give_same_fingerprint_regardless_of_count(spark, count):
    lexicon = build_lexicon(
        documents(spark, enumerate(["the a b c d e", "the z", "the"])), (1, 2)
    )
    shared_text = " ".join("abcde"[:count])
    df = spark.createDataFrame(
        [(f"the {shared_text} one", f"{shared_text} other words", "z")],
        ["text", "b", "c"],
    )
    for column in df.columns:
        df = add_fingerprints(df, lexicon, column, f"of_{column}")
    other_columns = ("of_b", "of_c", F.lit(None).cast("string"))
    assert collect_sorted(
        df.select(
            *(estimate_jaccard_similarity("of_text", other) for other in other_columns)
        )
    ) == [(1.0, 0.0, None)]


def test_fingerprint_depends_only_on_distinct_terms_in_idf_band(spark):
    texts = [generate_text(seed, 200) for seed in range(100)]
    doc_freqs = Counter(
        term for text in texts for term in set(re.findall(r"\w+", text))
    )
    band_terms = {
        term for term, count in doc_freqs.items() if 1 <= math.log(100 / count) <= 4
    }
    lexicon = build_lexicon(documents(spark, enumerate(texts)), (1, 4))
    assert lexicon.terms.count() == len(band_terms)
    doc_terms = band_terms.intersection(re.findall(r"\w+", texts[0]))
    equivalent_text = ", ".join(
        [*doc_terms, *doc_terms, *(doc_freqs.keys() - band_terms)]
    ).upper()
    variants_df = documents(
        spark,
        enumerate(
            [texts[0], equivalent_text, f"{texts[0]} {min(band_terms - doc_terms)}"]
        ),
    )
    original, reordered, extended = (
        row.fingerprint for row in add_fingerprints(variants_df, lexicon).collect()
    )
    assert original == reordered
    assert (
        1
        <= sum(a != b for a, b in zip(original.split(":"), extended.split(":")))
        <= 1 + fingerprints.DRAWS
    )


def test_estimate_approximates_true_jaccard_similarity(spark):
    rng, pairs = random.Random(0), []
    for overlap in (0, 60, 120, 180, 240) * 40:
        terms = [f"t{term_id}" for term_id in rng.sample(range(10**6), 240)]
        pairs.append(
            (
                overlap / 240,
                " ".join(terms[: 120 + overlap // 2]),
                " ".join(terms[120 - overlap // 2 :]),
            )
        )
    df = spark.createDataFrame(pairs, "truth DOUBLE, text STRING, other STRING")
    lexicon = build_lexicon(
        df.select(F.concat_ws(" ", "text", "other").alias("text")), (0, 10)
    )
    df = add_fingerprints(add_fingerprints(df, lexicon), lexicon, "other", "second")
    means = collect_sorted(
        df.groupBy("truth").agg(
            F.avg(estimate_jaccard_similarity("fingerprint", "second"))
        )
    )
    assert means[0] == (0, 0) and means[-1] == (1, 1)
    assert all(abs(expected - mean) < 0.1 for expected, mean in means)


def test_joined_and_broadcast_lexicons_match_on_edge_case_rows(spark, monkeypatch):
    docs = documents(spark, edge_case_rows())
    columns = ("doc_id", "text", "fingerprint", "row")
    broadcast_rows = collect_sorted(
        add_fingerprints(docs, build_lexicon(docs, (1, 2))), *columns
    )
    monkeypatch.setattr(fingerprints, "MOST_BROADCAST_TERMS", 0)
    assert (
        collect_sorted(add_fingerprints(docs, build_lexicon(docs, (1, 2))), *columns)
        == broadcast_rows
    )
    assert len(broadcast_rows) == len(edge_case_rows())
    _, texts, actual, _ = zip(*broadcast_rows)
    assert list(actual) == reference_fingerprints(texts, (1, 2))


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert add_fingerprints(docs, build_lexicon(docs)).collect() == []
