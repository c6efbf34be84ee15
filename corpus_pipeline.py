"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns, regardless of name, and keep ``n_chars`` up to date; the last
reads only the id and text. Null text is treated as empty, and text is never truncated. Null ids and duplicate
rows are allowed, and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT --work FOLDER --index FOLDER``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.corpus import tokenizer_path
from wattshed.llm.exact_dedup import drop_exact_duplicates
from wattshed.llm.jaccard import drop_near_duplicates
from wattshed.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from wattshed.llm.quality import drop_low_quality
from wattshed.llm.queries import PACKING_TOKENIZER, train_quality_model
from wattshed.llm.secrets import redact_secrets
from wattshed.llm.stages import run_stages
from wattshed.session import build_session, short_lived_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`. With no labels, keep all rows."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_exact_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str, index: str | None = None
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the highest id per group.

    If `index` points to a digest index directory, also drop texts already indexed by other runs.
    """
    return drop_exact_duplicates(docs, index)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any rows."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each piece's token ids, checksum and position in a 2048-token sequence.

    Special tokens in the text are encoded as plain text so they can't be mistaken for an end-of-document marker.
    """
    packed_df = pack_pieces(
        tokenize_and_split(
            docs, tokenizer_path(PACKING_TOKENIZER), special_as_text=True
        )
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in `sf_dir`, materializing each result to scratch storage."""
    return run_stages(spark, STAGES, sf_dir)["packing"]


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the training sequences of a corpus, and print how many rows each stage left."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--work",
        help="where the stages keep their results; name it again to resume a run",
    )
    parser.add_argument(
        "--index",
        help="a digest index that runs share, so that each keeps only new texts",
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    stages = dict(STAGES, exact_dedup=partial(keep_one_exact_copy, index=args.index))
    with short_lived_scratch():
        results = run_stages(spark, list(stages.items()), args.tables, args.work)
        assemble_sequences(results["packing"]).write.parquet(args.output)
        for name, df in results.items():
            print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
