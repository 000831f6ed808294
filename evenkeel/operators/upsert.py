"""Upserts between DataFrames, with the semantics of SQL ``MERGE``.

The key need not be unique in the target: every matched row takes all values of the batch row, nulls included,
and remains a separate row. Null keys never match. ``tables.merge`` applies the same logic to a stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.joins import join
from evenkeel.plans.sizes import (
    UPSERT_BROADCAST_LIMIT,
    Size,
    SizedFrame,
    can_broadcast,
    materialize_with_size,
)

UPDATED = "_updated"
INSERTED = "_inserted"


class MergeConflictError(ValueError):
    """Raised when multiple batch rows would update the same target row.

    ``conflicts`` lists all conflicting keys, with their ``batch_rows`` and ``target_rows`` counts.
    """

    def __init__(self, conflicts: DataFrame):
        super().__init__(
            f"several batch rows match the same target row, as in {conflicts.first()}"
        )
        self.conflicts = conflicts


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert a batch of changes into the target and add the ``UPDATED`` and ``INSERTED`` flags.

    A batch small enough to broadcast avoids shuffling the target. A larger one uses a single full outer join.
    """
    batch = materialize_with_size(changes.select(*target.columns))
    check_merge_conflicts(target, batch.rows, keys)
    if not can_broadcast(target.sparkSession, batch.size, UPSERT_BROADCAST_LIMIT):
        return apply_updates(target, batch, keys, "full")
    # The matched keys are a subset of the batch keys, so the batch size is an upper bound.
    matched_keys = SizedFrame(
        get_matched_rows(target.select(*keys), batch, keys).distinct(), batch.size
    )
    return apply_updates(target, batch, keys, "left").unionByName(
        get_rows_to_insert(batch.rows, matched_keys, keys)
    )


def get_matched_rows(
    target: DataFrame, batch: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is in the batch."""
    return _join_batch(target, batch.rows, batch.size, keys, "left_semi")


def apply_updates(
    target: DataFrame, batch: SizedFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Update the matched rows. ``how`` is ``left`` to drop unmatched batch rows, or ``full`` to insert them."""
    aliases = {
        column: f"_new_{i}"
        for i, column in enumerate(target.columns)
        if column not in keys
    }
    changes = batch.rows.withColumnsRenamed(aliases).select(
        *keys, *aliases.values(), F.expr("true AS _in_batch")
    )
    joined = _join_batch(
        target.selectExpr("*", "true AS _in_target"), changes, batch.size, keys, how
    )
    return joined.selectExpr(
        *(
            (
                f"if(_in_batch, {aliases[column]}, `{column}`) AS `{column}`"
                if column in aliases
                else f"`{column}`"
            )
            for column in target.columns
        ),
        f"_in_batch IS NOT NULL AND _in_target IS NOT NULL AS {UPDATED}",
        f"_in_target IS NULL AS {INSERTED}",
    )


def get_rows_to_insert(
    batch: DataFrame, matched_keys: SizedFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``matched_keys``, flagged as inserts."""
    if matched_keys:
        batch = _join_batch(
            batch, matched_keys.rows, matched_keys.size, keys, "left_anti"
        ).select(*batch.columns)
    return batch.selectExpr("*", f"false AS {UPDATED}", f"true AS {INSERTED}")


def check_merge_conflicts(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``MergeConflictError`` if a target key appears more than once in the batch."""
    duplicates = materialize_with_size(
        batch.groupBy(*keys)
        .agg(F.expr("count(*) AS batch_rows"))
        .filter("batch_rows > 1")
    )
    if duplicates.size.rows:
        matches = _join_batch(
            target.select(*keys), duplicates.rows, duplicates.size, keys, "inner"
        )
        conflicts = materialize_with_size(
            matches.groupBy(*keys, "batch_rows").agg(F.expr("count(*) AS target_rows"))
        )
        if conflicts.size.rows:
            raise MergeConflictError(conflicts.rows)


def compute_upsert_impact(
    target: DataFrame, batch: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``action``, ``matched_rows`` and ``changed_rows`` for each batch row. Batch keys must be unique."""
    values = F.struct(*(column for column in target.columns if column not in keys))
    old = target.select(*keys, values.alias("_old"))
    new = batch.rows.select(*keys, values.alias("_new"))
    matches = _join_batch(old, new, batch.size, keys, "inner")
    return (
        matches.select(*keys, F.expr("NOT _old <=> _new AS _changed"))
        .unionByName(batch.rows.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.expr("if(count(_changed) > 0, 'update', 'insert') AS action"),
            F.expr("count(_changed) AS matched_rows"),
            F.expr("count_if(_changed) AS changed_rows"),
        )
    )


def _join_batch(
    left: DataFrame, batch: DataFrame, batch_size: Size, keys: Sequence[str], how: str
) -> DataFrame:
    return join(
        left,
        batch,
        keys,
        how,
        right_size=batch_size,
        broadcast_limit=UPSERT_BROADCAST_LIMIT,
    )
