from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import collect_sorted
from tests.llm.samples import documents
from wattshed.llm.stages import run_stages


def keep_odd(spark, docs, folder):
    return docs.where("doc_id % 2 = 1")


def shout(spark, docs, folder):
    return docs.withColumn("text", F.upper("text"))


def break_off(spark, docs, folder):
    return docs.withColumn(
        "text",
        F.when(F.col("doc_id") == 3, F.raise_error("broke off")).otherwise("wrong"),
    )


def test_run_resumes_after_last_completed_stage(spark, tmp_path):
    corpus_dir, other_corpus_dir, work_dir = (
        str(tmp_path / name) for name in ("corpus", "other", "work")
    )
    for input_dir in (corpus_dir, other_corpus_dir):
        documents(spark, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
            f"{input_dir}/documents.parquet"
        )
    with pytest.raises(PySparkException, match="broke off"):
        run_stages(
            spark, [("filter", keep_odd), ("change", break_off)], corpus_dir, work_dir
        )

    stages = [("filter", break_off), ("change", shout)]
    results = run_stages(spark, stages, corpus_dir, work_dir)
    assert [collect_sorted(df, "text") for df in results.values()] == [
        [("a",), ("c",)],
        [("A",), ("C",)],
    ]
    for rerun_stages, rerun_dir in (
        (stages[::-1], corpus_dir),
        (stages, other_corpus_dir),
    ):
        with pytest.raises(ValueError, match="records filter"):
            run_stages(spark, rerun_stages, rerun_dir, work_dir)
