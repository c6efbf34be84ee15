from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_sorted
from tests.llm.samples import documents, edge_case_rows
from wattshed.llm.corpus import read_table, tokenizer_path
from wattshed.llm.queries import PACKING_TOKENIZER
from wattshed.session import materialize


def test_each_stage_handles_its_bad_input_and_preserves_clean_documents(
    spark, sample_folder, either_join
):
    labelled_df = read_table(spark, sample_folder, "documents").join(
        read_table(spark, sample_folder, "labels"), "doc_id"
    )
    clean_rows = (
        labelled_df.where("quality = 1 AND n_chars > 2000 AND NOT text RLIKE '[0-9]'")
        .orderBy("doc_id")
        .take(4)
    )
    a, b, c, d = (row.text for row in clean_rows)
    # The spam text and the credential are synthetic test data.
    rows = [
        (1, a),
        (2, a),
        (3, b),
        (4, f"{b} more"),
        (5, f"{c} token = madeupmadeup"),
        (6, "BUY!! NOW$$$ " * 99),
    ]
    docs = input_df = documents(spark, [*rows, (None, d), (None, d)])
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_folder), name)
        assert docs.dtypes == input_df.dtypes
        ids_per_stage.append([doc_id for (doc_id,) in collect_sorted(docs, "doc_id")])
    assert ids_per_stage == [
        [None, None, 1, 2, 3, 4, 5],
        [None, 2, 3, 4, 5],
        [None, 2, 3, 5],
        [None, 2, 3, 5],
    ]
    assert collect_sorted(docs, "doc_id", "text") == [
        (None, d),
        (2, a),
        (3, b),
        (5, f"{c} [REDACTED]"),
    ]
    pieces = corpus_pipeline.pack_sequences(spark, docs, sample_folder)
    assert collect_sorted(pieces.where("piece = 0"), "doc_id") == [
        (None,),
        (2,),
        (3,),
        (5,),
    ]


@pytest.mark.parametrize(
    ("rows", "pieces"), [([], []), ([(1, None), (2, ""), (None, None)], [(2, 1, 0, 0)])]
)
def test_runs_without_text_or_labels(spark, tmp_path, rows, pieces):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id BIGINT, quality INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, str(tmp_path)),
            "doc_id",
            "length",
            "sequence_id",
            "offset",
        )
        == pieces
    )


def test_job_writes_sequences_and_reuses_completed_stages(spark, tmp_path, capsys):
    documents(spark, [(1, "one"), (2, "ONE"), (3, "two")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "doc_id BIGINT, quality INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    for output_path in (str(tmp_path / "first"), str(tmp_path / "again")):
        corpus_pipeline.main(
            [str(tmp_path), output_path, "--work", str(tmp_path / "work")]
        )
        assert [
            sorted(row.doc_ids) for row in spark.read.parquet(output_path).collect()
        ] == [[2, 3]]
        assert "quality: 3 rows\nexact_dedup: 2 rows\n" in capsys.readouterr().out
    assert len(list((tmp_path / "work").glob("packing-*"))) == 1


def run_job_and_decode(spark, folder, docs, *options):
    """Run the job without labels and decode its output. Each document must fit in a single sequence."""
    docs.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([], "doc_id BIGINT, quality INT").write.parquet(
        str(folder / "labels.parquet")
    )
    corpus_pipeline.main([str(folder), str(folder / "sequences"), *options])
    ids = np.frombuffer(
        b"".join(
            row.ids for row in spark.read.parquet(str(folder / "sequences")).collect()
        ),
        "<u4",
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    return sorted(
        tokenizer.decode(doc_tokens[:-1])
        for doc_tokens in np.split(ids, 1 + np.flatnonzero(ids == 0))[:-1]
    )


def test_job_redacts_private_keys_and_encodes_special_tokens_as_text(spark, tmp_path):
    # The key is synthetic test data.
    key = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\nbWFkZSB1cA"
    texts = [
        f"a {key}\n-----END RSA PRIVATE KEY----- b",
        f"cut {key}",
        "one<|endoftext|>text",
    ]
    docs = documents(spark, enumerate(texts)).withColumnRenamed("text", "Text")
    assert run_job_and_decode(spark, tmp_path, docs) == [
        "a [REDACTED] b",
        "cut [REDACTED]",
        "one<|endoftext|>text",
    ]


def test_jobs_deduplicate_against_shared_index_and_clean_up_checkpoints(
    spark, tmp_path
):
    def list_checkpoint_dirs():
        return {
            path
            for path in Path(spark.conf.get("spark.checkpoint.dir")).glob("*")
            if path.is_dir()
        }

    unrelated_df = materialize(spark.range(3), "others")
    index_args = ("--index", str(tmp_path / "index"))
    dirs_before = list_checkpoint_dirs()
    assert run_job_and_decode(
        spark, tmp_path / "may", documents(spark, enumerate("ab")), *index_args
    ) == ["a", "b"]
    assert run_job_and_decode(
        spark, tmp_path / "june", documents(spark, enumerate("Bc", 5)), *index_args
    ) == ["c"]
    assert list_checkpoint_dirs() == dirs_before and unrelated_df.count() == 3


def test_edge_case_rows_and_long_texts_pass_all_stages_without_truncation(
    spark, tmp_path
):
    documents(spark, edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "doc_id BIGINT, quality INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    pieces = collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "piece", "ids"
    )
    assert [doc_id for doc_id, piece, _ in pieces if piece == 0] == [
        None,
        -(2**63),
        2,
        3,
        4,
        5,
        6,
        6,
        2**63 - 1,
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    for long_doc_id in (4, 2**63 - 1):
        ids = np.frombuffer(
            b"".join(ids for doc_id, _, ids in pieces if doc_id == long_doc_id), "<u4"
        )
        assert tokenizer.decode(ids[:-1]) == dict(edge_case_rows())[long_doc_id]
