"""Skew-safe group aggregates and ranks, sampling, and joins back to documents, using only native Spark."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.draws import uniform
from evenkeel.operators.joins import join
from evenkeel.plans.shuffle import get_shuffle_parallelism
from evenkeel.plans.sizes import MB, Size, can_broadcast, materialize_with_size
from evenkeel.sources.literals import to_arrow_table

BROADCAST_LIMIT = 32 * MB

# The salts used by a group are tracked in a bitmask that must fit in one long.
_SALTS = 64


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    spread: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``. Keys must not be null.

    A window function would sort a whole group in one task. Instead, the aggregates are combined map-side and joined
    back with a salt derived from the ``spread`` columns. They are replicated only to the salts their group uses, so
    small groups add no overhead, and Spark can split the salted join further. ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread), F.lit(_SALTS)).cast("int")
    )
    groups = salted.groupBy(*keys).agg(
        *aggs, F.expr("bit_or(shiftleft(1L, _salt)) AS _salts")
    )
    if having is not None:
        groups = groups.filter(having)
    used_salts = F.expr(
        f"filter(sequence(0, {_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    replicated = groups.withColumn("_salt", F.explode(used_salts)).drop("_salts")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")


def with_rank(
    df: DataFrame, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Assign consecutive zero-based ranks within each ``key``, in a pseudorandom order determined by ``id_cols``.

    Each group is hashed into as many buckets as there are shuffle partitions. Each bucket is ranked separately and
    offset by the row count of the preceding buckets, so no task sorts a whole group. ``df`` is read twice.
    """
    bucketed = df.withColumn(
        "_cell",
        F.pmod(F.xxhash64(*id_cols), F.lit(get_shuffle_parallelism(df.sparkSession))),
    )
    cumsum = F.sum("count").over(Window.partitionBy(key).orderBy("_cell"))
    offsets = (
        bucketed.groupBy(key, "_cell")
        .count()
        .select(key, "_cell", (cumsum - F.col("count")).alias("_before"))
    )
    row_num = F.row_number().over(Window.partitionBy(key, "_cell").orderBy(*id_cols))
    ranked = bucketed.join(offsets.hint("merge"), [key, "_cell"]).withColumn(
        output_col, F.col("_before") + row_num - 1
    )
    return ranked.drop("_cell", "_before")


def join_on_rank_ranges(
    ranked: DataFrame, ranges: Sequence[Sequence[int]], schema: str
) -> DataFrame:
    """Join each row by key to the range containing its ``rank``. Ranges start with key, ``first_rank``, ``end_rank``.

    Ranks are binned into blocks of the average range length, and the join is on key and block. Each row is therefore
    compared with at most three ranges on average, regardless of how many its key has.
    """
    block_size = max(
        1, sum(end - start for _, start, end, *_ in ranges) // max(len(ranges), 1)
    )
    records = [
        (key, start, end, *rest, block_id)
        for key, start, end, *rest in ranges
        for block_id in range(start // block_size, (end - 1) // block_size + 1)
    ]
    table, spark_schema = to_arrow_table(records, f"{schema}, _block long")
    candidates = join(
        ranked.withColumn("_block", F.expr(f"rank DIV {block_size}")),
        ranked.sparkSession.createDataFrame(table, spark_schema),
        [spark_schema.names[0], "_block"],
        "inner",
        right_size=Size(table.num_rows, table.nbytes),
        broadcast_limit=BROADCAST_LIMIT,
    )
    return candidates.filter("rank >= first_rank AND rank < end_rank").drop("_block")


def bounded_sample(df: DataFrame, id_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, selected and ordered by a hash of ``id_cols``. A prefilter avoids a full sort."""
    draw = uniform("sample", *id_cols)
    return (
        df.filter(draw < (2 * max_rows + 50) / max(df.count(), 1))
        .orderBy(draw, *id_cols)
        .limit(max_rows)
    )


def document_key() -> Column:
    """Build a key that sorts by id and distinguishes documents with null or repeated ids. Duplicate rows share it."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias(
        "document"
    )


def join_to_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``results`` (one row per ``document_key``) to ``docs``, whose columns are returned in the ``row`` struct.

    The results are materialized to measure their size and broadcast if small, which avoids shuffling the text.
    """
    staged = materialize_with_size(results)
    use_broadcast = can_broadcast(docs.sparkSession, staged.size, BROADCAST_LIMIT)
    keyed = docs.select(document_key(), F.struct("*").alias("row"))
    return keyed.join(
        staged.rows.hint("broadcast" if use_broadcast else "merge"), "document", how
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used inside a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]
