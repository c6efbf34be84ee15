from __future__ import annotations

import math
import unicodedata
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted
from tests.llm.samples import documents, edge_case_rows, generate_text
from wattshed.llm import queries
from wattshed.llm.corpus import read_table
from wattshed.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def reference_statistics(text):
    def arcsine_ratio(count, total):
        return math.asin(math.sqrt(count / (total + 30)))

    words = text.encode().split()
    trigrams = [
        tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    categories = [
        unicodedata.category(char) for char in text if char not in "\t\n\v\f\r"
    ]
    visible, letters, digits = (
        sum(category[0] in group for category in categories)
        for group in ("CLMNPS", "LM", "N")
    )
    punctuation = sum(map(text.count, ".,;:?。，、؟،।"))
    return [
        math.log1p(len(words)),
        math.log1p(visible / max(len(words), 1)),
        math.log1p(len(words) / len(text.split("\n"))),
        arcsine_ratio(categories.count("Lu"), letters),
        *(
            arcsine_ratio(count, visible)
            for count in (digits, visible - letters - digits - punctuation, punctuation)
        ),
        arcsine_ratio(sum(len(word) <= 3 for word in words), len(words)),
        arcsine_ratio(sum(a == b for a, b in pairwise(words)), len(words)),
        *(
            arcsine_ratio(len(items) - len(set(items)), len(items))
            for items in (words, trigrams)
        ),
    ]


def test_sample_scores_match_reference(spark, sample_folder):
    docs = read_table(spark, sample_folder, "documents")
    statistics = {row.doc_id: reference_statistics(row.text) for row in docs.collect()}
    labels = collect_sorted(
        read_table(spark, sample_folder, "labels"), "doc_id", "quality"
    )
    training = [
        (statistics[doc_id], label)
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 3 != 1
    ]
    classes = [
        np.array([row for row, label in training if label == class_label])
        for class_label in (0, 1)
    ]
    class_covs = [np.cov(rows.T, bias=True) for rows in classes]
    pooled_cov = sum(
        len(rows) * covariance for rows, covariance in zip(classes, class_covs)
    ) / len(training)
    ids, scores = zip(
        *collect_sorted(queries.quality_scores(spark, sample_folder), "doc_id", "score")
    )
    log_joint = []
    for rows, covariance in zip(classes, class_covs):
        covariance = 0.95 * (0.8 * covariance + 0.2 * pooled_cov) + 0.05 * np.diag(
            np.vstack(classes).var(axis=0) + 1e-4
        )
        centered = np.array([statistics[doc_id] for doc_id in ids]) - rows.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        log_joint.append(
            math.log(len(rows) + 1) - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    assert list(ids) == sorted(statistics)
    assert scores == pytest.approx(
        np.exp(log_joint[1] - np.logaddexp(*log_joint)), abs=1e-7
    )


def test_held_out_recall_without_label_leakage(spark, sample_folder, tmp_path):
    labels = read_table(spark, sample_folder, "labels")
    flipped_quality = F.when(queries.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    predictions_df = (
        queries.quality_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels, "doc_id")
    )
    recalls = dict(
        predictions_df.groupBy("quality")
        .agg(F.avg(F.expr("INT(predicted = quality)")))
        .collect()
    )
    assert recalls[0] > 0.9 and recalls[1] > 0.97


def test_scores_match_gaussian_posterior():
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)) + shift for shift in (0, 1)
    ]
    augmented = [np.column_stack([np.ones(200), rows]) for rows in classes]
    model = QualityModel.from_moments(
        np.array([rows.T @ rows for rows in augmented]), pooling=0.25, shrinkage=0.5
    )
    class_covs = [np.cov(rows.T, bias=True) for rows in classes]
    points, densities = rng.normal(size=(5, 3)), []
    for rows, covariance in zip(classes, class_covs):
        covariance = (
            0.75 * covariance
            + 0.25 * np.mean(class_covs, axis=0)
            + np.diag(np.vstack(classes).var(axis=0))
        ) / 2
        centered = points - rows.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance)))
    assert model.score(points) == pytest.approx(densities[1] / sum(densities), abs=1e-4)


def test_statistics_use_full_text_and_are_independent_per_row():
    texts = pa.array(
        ["", "a a", "a b", generate_text(1, 9000), generate_text(1, 9000) + " $$$"]
    )
    batch_stats = text_statistics(texts)
    assert np.array_equal(
        batch_stats,
        np.vstack([text_statistics(texts[row : row + 1]) for row in range(5)]),
    )
    assert np.isfinite(batch_stats).all() and not np.array_equal(
        batch_stats[3], batch_stats[4]
    )


def test_handles_edge_case_rows_and_labels(spark, either_join):
    clean_rows = [(100 + seed, generate_text(seed, 30 + seed)) for seed in range(30)]
    spam_rows = [
        (200 + seed, generate_text(seed, 30 + seed).upper().replace(" ", "!! "))
        for seed in range(10)
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in clean_rows + spam_rows]
    labels += [(100, 1), (5, 0), (5, 1), (6, None), (None, 0), (4, 7), (999, 0)]
    docs = documents(spark, clean_rows + spam_rows + edge_case_rows())
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model.prior_log_odds == pytest.approx(np.log(31 / 11))
    scores = collect_sorted(score_quality(docs, model), "doc_id", "score")
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]
    assert (
        collect_sorted(
            drop_low_quality(docs.where("doc_id BETWEEN 100 AND 300"), model),
            "doc_id",
            "text",
        )
        == clean_rows
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 2 / 3)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, None)])
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 2
    )
