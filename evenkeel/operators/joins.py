"""Skew-aware equi-joins that match ``left.join(right, keys, how)`` without sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenkeel.functions.rows import any_null
from evenkeel.operators.salting import (
    SALT_COLUMNS,
    HotKey,
    find_hot_keys,
    build_hot_key_table,
    salt,
    unsalt,
)
from evenkeel.plans.shuffle import get_shuffle_parallelism
from evenkeel.plans.sizes import (
    JOIN_BROADCAST_LIMIT,
    Size,
    broadcasts_allowed,
    can_broadcast,
    measure_size,
    materialize_with_size,
)
from evenkeel.sources.literals import to_arrow_table

JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti")
_FILTERING = ("left_semi", "left_anti")
_KEEP_UNMATCHED_LEFT = ("left", "full", "left_anti")
_KEEP_UNMATCHED_RIGHT = ("right", "full")

# Once hot keys reach this share of the work, scanning their rows separately is cheaper than shuffling them.
_WORTH_A_SECOND_SCAN = 0.2


def join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: str | None = None,
    right_size: Size | None = None,
    broadcast_limit: int = JOIN_BROADCAST_LIMIT,
    partitions: int | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed ``left`` to ``right`` using the cheapest safe strategy.

    ``right`` is measured unless ``right_size`` is given. If it fits in ``broadcast_limit``, it is broadcast and
    ``left`` is not shuffled. Otherwise this falls back to ``skew_join``, forwarding ``partitions`` and ``hashed``.

    ``condition`` is a SQL predicate applied in addition to key equality. Right and full joins do not support it.
    """
    _validate_join_type(how, condition)
    keys = list(keys)
    if how in _FILTERING and not condition:
        right = right.select(*keys)
    if how == "full" or not can_broadcast(
        left.sparkSession, right_size or measure_size(right), broadcast_limit
    ):
        options = {
            "partitions": partitions,
            "broadcast_limit": broadcast_limit,
            "hashed": hashed,
        }
        return skew_join(left, right, keys, how, condition=condition, **options)
    if how != "right":
        return _join_with_condition(left, F.broadcast(right), keys, how, condition)
    # Spark cannot broadcast the preserved side of an outer join, so find its unmatched rows separately.
    # The matched keys are a subset of the keys of ``right``, so they are also small enough to broadcast.
    matched_keys = (
        left.select(*keys)
        .join(F.broadcast(right.select(*keys)), keys, "left_semi")
        .distinct()
    )
    unmatched = right.join(F.broadcast(matched_keys), keys, "left_anti")
    return left.join(F.broadcast(right), keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    key_pairs: Mapping[str, str],
    how: str = "left",
    **options: object,
) -> DataFrame:
    """Run ``join`` on differently named keys, mapped from left name to right name. Both sides keep their keys."""
    join_keys = [f"_key_{index}" for index in range(len(key_pairs))]
    left, right = (
        rows.withColumns(dict(zip(join_keys, map(F.col, names))))
        for rows, names in ((left, key_pairs.keys()), (right, key_pairs.values()))
    )
    return join(left, right, join_keys, how, **options).drop(*join_keys)


def join_records(
    rows: DataFrame, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Inner-join ``rows`` to Python records, such as a per-file plan, on the records' first column."""
    table, spark_schema = to_arrow_table(records, schema)
    lookup = rows.sparkSession.createDataFrame(table, spark_schema)
    return join(
        rows,
        lookup,
        spark_schema.names[:1],
        "inner",
        right_size=Size(table.num_rows, table.nbytes),
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: str | None = None,
    right_unique: bool = False,
    broadcast_limit: int = JOIN_BROADCAST_LIMIT,
    partitions: int | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Shuffle-join two large tables that may have hot keys on either or both sides.

    If the left side's hot keys have few matching right rows, only those matches are broadcast and the hot rows are
    not shuffled. All other hot keys are salted. Both inputs are read more than once, so they should be scans or
    materialized DataFrames. ``right_unique`` skips hot key detection on the right side.

    ``hashed`` uses a shuffled hash join, which avoids sorting, but each partition of ``right`` must fit in memory.
    """
    _validate_join_type(how, condition)
    keys = list(keys)
    has_null_key = any_null(keys)
    if how not in _KEEP_UNMATCHED_LEFT:
        left = left.filter(~has_null_key)
    if how not in _KEEP_UNMATCHED_RIGHT:
        right = right.filter(~has_null_key)
    if how in _FILTERING and not condition:
        right = right.select(*keys).distinct()
        right_unique = True
    num_tasks = partitions or get_shuffle_parallelism(left.sparkSession)
    hot_keys = find_hot_keys(
        left, right.limit(0) if right_unique else right, keys, num_tasks
    )

    unshuffled = {}
    if any(key.is_null for key in hot_keys):
        # Null keys never match, and shuffling them would send all their rows to one task.
        if how in _KEEP_UNMATCHED_LEFT:
            unshuffled["left"] = left.filter(has_null_key)
        if how in _KEEP_UNMATCHED_RIGHT:
            unshuffled["right"], right = right.filter(has_null_key), right.filter(
                ~has_null_key
            )
        hot_keys = [key for key in hot_keys if not key.is_null]

    if condition and how != "inner":
        # Deciding whether a left row has a match requires all right rows for its key, so do not split the right side.
        hot_keys = [
            replace(key, left_pieces=key.left_pieces * key.right_pieces, right_pieces=1)
            for key in hot_keys
        ]
    left_hot_keys = [key for key in hot_keys if key.right_pieces == 1]
    if broadcast_result := _broadcast_join_hot_keys(
        left, right, keys, how, condition, left_hot_keys, broadcast_limit
    ):
        unshuffled["left"], left, right = broadcast_result
        hot_keys = [key for key in hot_keys if key.right_pieces > 1]

    if "left" in unshuffled:
        left = left.filter(~has_null_key)
    joined = _shuffle_join(
        left, right, keys, how, condition, partitions, hot_keys, hashed
    )
    for rows in unshuffled.values():
        joined = joined.unionByName(rows, allowMissingColumns=True)
    return joined


def _broadcast_join_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    condition: str | None,
    hot_keys: list[HotKey],
    broadcast_limit: int,
) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Broadcast-join the hot keys and return the result with the remaining left and right rows.

    Returns None if broadcasting is unsafe or not worth the extra scan.
    """
    if sum(
        key.share for key in hot_keys
    ) < _WORTH_A_SECOND_SCAN or not broadcasts_allowed(left.sparkSession):
        return None
    hot_keys_df = build_hot_key_table(left, right, keys, hot_keys).select(
        *keys, F.expr("true AS _listed")
    )
    hot_right = materialize_with_size(right.join(hot_keys_df, keys, "left_semi"))
    if not hot_right.size.fits(broadcast_limit):
        return None
    # Include null-key rows in the same scan. Every hot right row has a match, since its key was seen on the left.
    hot_left = (
        left.join(hot_keys_df, keys, "left")
        .filter(F.col("_listed") | any_null(keys))
        .drop("_listed")
    )
    how = {"right": "inner", "full": "left"}.get(how, how)
    joined = _join_with_condition(
        hot_left, F.broadcast(hot_right.rows), keys, how, condition
    )
    return (
        joined,
        left.join(hot_keys_df, keys, "left_anti"),
        right.join(hot_keys_df, keys, "left_anti"),
    )


def _shuffle_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    condition: str | None,
    partitions: int | None,
    hot_keys: Sequence[HotKey],
    hashed: bool,
) -> DataFrame:
    join_keys = keys
    if hot_keys:
        hot_keys_df = build_hot_key_table(left, right, keys, hot_keys)
        left = salt(left, "left", keys, hot_keys_df)
        right = salt(right, "right", keys, hot_keys_df)
        join_keys = [*keys, *SALT_COLUMNS]
    if partitions:
        left = left.repartition(partitions, *join_keys)
        right = right.repartition(partitions, *join_keys)
    joined = _join_with_condition(
        left,
        right.hint("shuffle_hash" if hashed else "merge"),
        join_keys,
        how,
        condition,
    )
    return (
        unsalt(joined, outer=how in ("left", "right", "full")) if hot_keys else joined
    )


def _join_with_condition(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, condition: str | None
) -> DataFrame:
    """Join on ``keys`` with an optional extra predicate, which Spark's join on column names does not support."""
    if not condition:
        return left.join(right, keys, how)
    right_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    predicates = [
        *(F.col(key) == F.col(alias) for key, alias in right_aliases.items()),
        F.expr(condition),
    ]
    reordered_left = left.select(
        *keys, *(f"`{column}`" for column in left.columns if column not in keys)
    )
    return reordered_left.join(
        right.withColumnsRenamed(right_aliases), predicates, how
    ).drop(*right_aliases.values())


def _validate_join_type(how: str, condition: str | None) -> None:
    if condition and how in _KEEP_UNMATCHED_RIGHT:
        raise ValueError(f"a {how} join takes no condition")
    if how not in JOIN_TYPES:
        raise ValueError(f"join type {how!r} is none of {', '.join(JOIN_TYPES)}")
