"""Read documents and apply annotations and filter decisions computed on narrow projections of them.

These are joined back on `ROW_KEY` (the document id and a hash of its text), so they match the
right row even when ids are null or duplicated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.session import materialize_for_join

ROW_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """Resolve a vocabulary file against the directory in the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {name}, or pass the file's path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def text_hash(column: str = "text") -> Column:
    return F.xxhash64(sanitize_text(column)).alias("text_hash")


def checksum(*columns: Column | str) -> Column:
    """Aggregate the given columns into a checksum that is independent of row order."""
    return F.concat_ws(
        "_", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38, 0)"))
    )


def _resolve_column_name(names: list[str], name: str) -> str | None:
    """Resolve a lowercase column name case-insensitively, as Spark does, preferring an exact match."""
    return (
        name
        if name in names
        else next((candidate for candidate in names if candidate.lower() == name), None)
    )


def unpack_documents(
    df: DataFrame, text: Column | None = None, **extra_cols: Column
) -> DataFrame:
    """Flatten the ``row`` struct into the original document columns and append `extra_cols`.

    Extra columns replace those of the same name. If given, `text` replaces the text and updates any ``n_chars`` column.
    """
    names = df.schema["row"].dataType.names
    replaced = {_resolve_column_name(names, name) for name in extra_cols}
    columns = {
        name: F.col("row")[name] for name in names if name not in replaced
    } | extra_cols
    if text is not None:
        columns[_resolve_column_name(names, "text")] = text
    docs = df.select(*(value.alias(name) for name, value in columns.items()))
    if text is not None and (length_col := _resolve_column_name(names, "n_chars")):
        return docs.withColumn(length_col, F.length(sanitize_text()).cast("bigint"))
    return docs


def join_annotations(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and left join its annotation columns, which are null if unmatched.

    `annotations_df` must be unique on `ROW_KEY`. The struct prevents column name collisions.
    """
    packed = docs.select(
        F.struct("*").alias("row"),
        doc_id().alias("row_id"),
        text_hash().alias("row_hash"),
    )
    join_condition = F.col("row_id").eqNullSafe(F.col("doc_id")) & (
        F.col("row_hash") == F.col("text_hash")
    )
    return packed.join(annotations_df, join_condition, "left").drop(
        "row_id", "row_hash"
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in `decisions` (one row per document), with all columns unchanged.

    When one of several rows with the same id and text is kept, the other columns break the tie.
    """
    keep_flags = decisions.groupBy(*ROW_KEY).agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    keys_with_drops = materialize_for_join(
        keep_flags.where(~F.col("all_stay")), "losses"
    )
    annotated = join_annotations(docs, keys_with_drops)
    kept_docs = annotated.where(F.col("one_stays").isNull()).select("row")
    if not keys_with_drops.where("one_stays").isEmpty():
        deduplicated = (
            annotated.where("one_stays")
            .groupBy(*ROW_KEY)
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
        kept_docs = kept_docs.union(deduplicated.select("row"))
    return kept_docs.select("row.*")
