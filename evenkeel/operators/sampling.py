"""Exact stratified sampling that preserves each key's share of the rows, and therefore the skew of the input.

Each row gets a random score, and the lowest-scoring rows of each key are kept. Nearly all rows are accepted or
rejected by threshold, so only a small waitlist needs ranking, even for a hot key (Meng, "Scalable Simple
Random Sampling and Stratified Sampling", ICML 2013).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.draws import seeded_hash, uniform
from evenkeel.functions.rows import row_hash
from evenkeel.operators.joins import join
from evenkeel.plans.shuffle import get_shuffle_parallelism
from evenkeel.plans.sizes import materialize_with_size
from evenkeel.sources.workspace import materialize

# Duplicates of a row are numbered in chunks of this size, so that several tasks can share the work.
_COPIES_PER_CHUNK = 2**16
# A key's cutoff score falls outside the waitlist with probability below exp(-_TAIL_BOUND_EXPONENT).
_TAIL_BOUND_EXPONENT = 36


def sample_per_key(
    df: DataFrame,
    key: str,
    downsample_factor: int,
    seed: int = 0,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Sample ``n / downsample_factor`` rows, rounded up or down, from each key with ``n`` rows, including null keys.

    All rows are equally likely to be selected. Scores derive from a row's values and duplicate index, so the sample
    is independent of file layout and partitioning. Indexing duplicates requires a shuffle, unless ``identity`` names
    columns that uniquely identify each row.
    """
    key_struct = F.struct(key).alias("_key")
    quotas = materialize_with_size(
        _compute_sample_quotas(df.groupBy(key_struct).count(), downsample_factor, seed)
    )
    unique_rows, identity = (
        (_add_duplicate_index(df), ["_copy"]) if identity is None else (df, identity)
    )
    score = uniform(f"{seed}/row", *identity, row_hash(df.columns))
    scored = unique_rows.select(*df.columns, key_struct, score.alias("_draw"))
    eligible = join(
        scored, quotas.rows, ["_key"], "inner", right_size=quotas.size
    ).filter("_draw < _hopeless_from")
    candidates = materialize(eligible)

    accepted = candidates.filter("_draw < _sure_below")
    # Each key's accepted rows are represented by a single count row, which sorts first.
    accepted_by_key = accepted.unionByName(
        quotas.rows, allowMissingColumns=True
    ).groupBy("_key", "_quota")
    waitlist = candidates.filter("_draw >= _sure_below").withColumn("_rows", F.lit(1))
    to_rank = waitlist.unionByName(
        accepted_by_key.agg(F.count("_draw").alias("_rows")), allowMissingColumns=True
    )

    window = Window.partitionBy("_key").orderBy("_draw")
    ranked = to_rank.select(
        "*",
        F.sum("_rows")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("_rank"),
        F.lead("_rows").over(window).isNull().alias("_last"),
    )
    is_selected = """
        CASE WHEN _rows > _quota OR (_last AND _rank < _quota)
             THEN raise_error('the draws are not independent; identity must tell all rows apart')
             ELSE _draw IS NOT NULL AND _rank <= _quota END
    """
    return accepted.select(*df.columns).union(
        ranked.filter(is_selected).select(*df.columns)
    )


def _add_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``_copy``, which differs between identical rows. They are counted and made anew, so none is sorted."""
    # Grouping normalizes -0.0 to 0.0, so track the sign of zero in a separate column.
    sign_columns = {
        name: f"_minus_{i}"
        for i, (name, dtype) in enumerate(df.dtypes)
        if dtype in ("float", "double")
    }
    sign_flags = (
        F.expr(f"`{name}` = 0 AND string(`{name}`) = '-0.0' AS {flag}")
        for name, flag in sign_columns.items()
    )
    counts = df.groupBy(*df.columns, *sign_flags).agg(F.expr("count(*) AS _copies"))
    single_chunk = counts.filter(f"_copies <= {_COPIES_PER_CHUNK}").selectExpr(
        "*", "0L AS _first"
    )
    multi_chunk = (
        counts.filter(f"_copies > {_COPIES_PER_CHUNK}")
        .selectExpr(
            "*", f"explode(sequence(0, _copies - 1, {_COPIES_PER_CHUNK})) AS _first"
        )
        .repartition(get_shuffle_parallelism(df.sparkSession), *df.columns, "_first")
    )
    index_expr = f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK}, _copies) - 1)) AS _number"
    signed_values = {
        name: F.expr(f"if({flag}, -`{name}`, `{name}`)")
        for name, flag in sign_columns.items()
    }
    return (
        single_chunk.union(multi_chunk)
        .selectExpr("*", index_expr)
        .withColumns(
            signed_values | {"_copy": F.struct("_number", *sign_columns.values())}
        )
    )


def _compute_sample_quotas(
    counts: DataFrame, downsample_factor: int, seed: int
) -> DataFrame:
    """Compute the sample size and the accept and reject thresholds for each key with a non-empty sample."""
    # Stochastic rounding gives the rows of rare keys the same inclusion probability as all others.
    rounding_offset = F.pmod(
        seeded_hash(f"{seed}/quota", "_key"), F.lit(downsample_factor)
    )
    margin = f"sqrt({2 * _TAIL_BOUND_EXPONENT} * _quota + {_TAIL_BOUND_EXPONENT**2})"
    return (
        counts.withColumn("_luck", rounding_offset)
        .withColumn("_quota", F.expr(f"(count + _luck) div {downsample_factor}"))
        .filter("_quota > 0")
        .selectExpr(
            "_key",
            "_quota",
            f"(_quota - {margin}) / count AS _sure_below",
            f"(_quota + {_TAIL_BOUND_EXPONENT} + {margin}) / count AS _hopeless_from",
        )
    )
