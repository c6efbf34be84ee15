"""Keyed upsert as a pure function of two DataFrames.

Updates and inserts use separate joins because a full outer join cannot be broadcast. With a small
batch, target rows therefore stream from scan to write and only their keys are shuffled. A large batch is
range-partitioned so that the joins, the id assignment and a range-partitioned write share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.values import quoted
from wattshed.operators.columns import check_columns
from wattshed.operators.numbering import (
    find_cut_points,
    number_rows,
    global_row_number,
    repartition_by_range,
)


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys, making the upsert ambiguous."""


@dataclass(frozen=True)
class MergeRule:
    """Controls how a batch row updates the target row with the same key.

    By default every column except the surrogate ``id`` is overwritten, even with nulls, and columns
    missing from the batch become null.

    protected: columns that keep their originally inserted value.
    keep_missing: leave columns missing from the batch unchanged.
    newest_by: overwrite only if the batch row is greater in these columns, with nulls sorting lowest.
        This makes the result independent of batch order.
    check_keys: reject a batch with duplicate keys. The check shuffles all keys, so disable it
        for a batch that is already deduplicated by key.
    """

    protected: tuple[str, ...] = ()
    keep_missing: bool = False
    newest_by: tuple[str, ...] = ()
    check_keys: bool = True

    def overwritten(
        self, table: Sequence[str], batch: Sequence[str], keys: Sequence[str]
    ) -> list[str]:
        """Return the table columns that a batch with the given columns overwrites."""
        missing_columns = sorted(set(self.protected) - set(table))
        if missing_columns:
            raise ValueError(f"the table has no columns {missing_columns} to protect")
        immutable_columns = {"id", *keys, *self.protected}
        return [
            name
            for name in table
            if name not in immutable_columns
            and (name in batch or not self.keep_missing)
        ]


def check_batch(batch: DataFrame, keys: Sequence[str], rule: MergeRule) -> None:
    """Validate that the batch has its key and ``newest_by`` columns and, with ``check_keys``, no duplicate keys.

    As in a unique index, a key containing a null never counts as a duplicate.
    """
    check_columns(batch, [*keys, *rule.newest_by])
    if rule.check_keys:
        duplicate = (
            batch.dropna(subset=list(keys))
            .groupBy(*keys)
            .count()
            .where(F.col("count") > 1)
            .first()
        )
        if duplicate:
            raise DuplicateKeyError(
                f"the batch holds a key more than once: {duplicate.asDict()}"
            )


def get_changed_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], rule: MergeRule
) -> DataFrame:
    """Return the keys of batch rows that are new, or newer than the target row according to ``newest_by``."""
    existing_df, incoming_df = (
        df.select(*keys, F.struct(*rule.newest_by).alias(name))
        for name, df in (("_old", target), ("_new", batch))
    )
    return (
        incoming_df.join(existing_df, list(keys), "left")
        .where("_old IS NULL OR _new > _old")
        .select(*keys)
    )


def apply_updates(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], rule: MergeRule
) -> DataFrame:
    """Return all target rows, updated from the matching batch rows according to `rule`."""
    update_condition = "_incoming IS NOT NULL"
    if rule.newest_by:
        order_cols = list(map(quoted, rule.newest_by))
        update_condition += f" AND struct({', '.join(f'_incoming.{name}' for name in order_cols)}) > struct({', '.join(order_cols)})"
    update_cols = set(
        map(quoted, rule.overwritten(target.columns, batch.columns, keys))
    )
    select_exprs = [
        (
            f"IF(_wins, _incoming.{name}, {name}) AS {name}"
            if name in update_cols
            else name
        )
        for name in map(quoted, target.columns)
    ]
    aligned_df = target.limit(0).unionByName(batch, allowMissingColumns=True)
    joined_df = target.join(
        aligned_df.select(*keys, F.struct("*").alias("_incoming")), list(keys), "left"
    )
    return joined_df.withColumn("_wins", F.expr(update_condition)).selectExpr(
        *select_exprs
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    rule: MergeRule = MergeRule(),
    *,
    id_order: Sequence[str] = ("source_id",),
    last_id: int | None = None,
    cuts: Sequence[int] | None = None,
    by_range: bool = False,
) -> DataFrame:
    """Return the target with matching rows updated and new rows inserted. No rows are deleted.

    The batch must have unique keys and only columns that exist in the target. If the target has a
    surrogate ``id``, new rows get consecutive ids after the current maximum (`last_id`, if known),
    ordered by `id_order`; see `number_rows`.

    With `by_range`, the result is range-partitioned at `cuts` on the first column of
    `id_order`, which must be a key column.
    """
    has_ids = "id" in target.columns
    if has_ids and last_id is None:
        last_id = target.agg(F.max("id")).first()[0] or 0
    unmatched_df = batch.join(target, list(keys), "left_anti")
    if not by_range:
        inserts_df = (
            number_rows(unmatched_df, id_order, "id", after=last_id, cuts=cuts)
            if has_ids
            else unmatched_df
        )
        return apply_updates(target, batch, keys, rule).unionByName(
            inserts_df, allowMissingColumns=True
        )

    if id_order[0] not in keys:
        raise ValueError(
            f"{id_order[0]} is no key column, so its ranges could part rows with the same key"
        )
    cuts = find_cut_points(batch, id_order[0]) if cuts is None else cuts
    existing_df, incoming_df = (
        repartition_by_range(df, id_order[0], cuts) for df in (target, batch)
    )
    # Sorting is fastest when the leading column is numeric and has high cardinality.
    join_keys = [*dict.fromkeys([id_order[0], *keys]), "_range"]
    # Use a left join and filter: Spark would push an anti join below the repartition, adding a shuffle.
    existing_keys_df = existing_df.select(*join_keys, F.lit(True).alias("_known"))
    inserts_df = (
        incoming_df.join(existing_keys_df, join_keys, "left")
        .where("_known IS NULL")
        .drop("_known")
    )
    if has_ids:
        inserts_df = inserts_df.withColumn(
            "id", global_row_number(unmatched_df, id_order, cuts, last_id)
        )
    return (
        apply_updates(existing_df, incoming_df, join_keys, rule)
        .unionByName(inserts_df, allowMissingColumns=True)
        .drop("_range")
    )
