"""Forecast each key's row count for the next period.

A key's rate is an exponentially weighted mean of its past periods, with spikes capped, times its segment's growth
factor. The decay and growth factors are selected by backtesting on the latest period and minimizing absolute error.
The candidates include the naive forecast, which repeats the last period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.arrays import constant_array
from evenkeel.operators.joins import join
from evenkeel.plans.sizes import materialize_with_size
from evenkeel.sources.workspace import materialize

PRIOR_KEYS = 200

# Candidates are listed simplest first because ties go to the earliest. A decay of 0 uses only the last period.
_DECAY_FACTORS = (0.0, 0.3, 0.5, 0.7, 0.9, 1.0)
_GROWTH_FACTORS = (1.0, 1.05, 0.95, 1.1, 0.9, 1.2, 0.8)


def forecast_load(
    history: DataFrame,
    segments: DataFrame,
    first_day: int,
    last_day: int,
    period_days: int,
    prior_keys: int = PRIOR_KEYS,
) -> DataFrame:
    """Return ``history_rows`` and the next period's ``predicted_rows`` for each key seen through ``last_day``.

    ``history`` has two columns, a key and a day number, and was recorded starting at ``first_day``.
    ``segments`` has two columns, a unique key and its segment. To avoid overfitting small segments, each segment's
    growth factor (weighted by its key count) is shrunk toward the global factor (weighted by ``prior_keys``).
    """
    history_days = last_day - first_day + 1
    # Fraction of each past period covered by the history, most recent first.
    coverage = [
        min(1.0, (history_days - day) / period_days)
        for day in range(0, history_days, period_days)
    ]
    counts = _period_counts(history, last_day, period_days).join(
        segments.toDF("key", "segment"), "key", "left"
    )
    # Wrap the segment in a struct to make the join null-safe.
    features = materialize(counts.withColumn("segment", F.struct("segment")))

    errors = materialize_with_size(_backtest(features, coverage))
    total_errors = errors.rows.groupBy("fade_no", "growth_no").agg(
        F.expr("sum(error) AS error")
    )
    decay_index, growth_index, _ = total_errors.orderBy(
        "error", "fade_no", "growth_no"
    ).first() or (0, 0, None)
    global_growth = _GROWTH_FACTORS[growth_index]
    segment_growth = F.expr("min_by(growth, struct(error, growth_no))")
    num_keys = F.max("keys")
    shrunk_growth = global_growth + (segment_growth - global_growth) * num_keys / (
        num_keys + prior_keys
    )
    growth_df = (
        errors.rows.filter(f"fade_no = {decay_index}")
        .groupBy("segment")
        .agg(shrunk_growth.alias("growth"))
    )
    rate = _estimate_rate(_DECAY_FACTORS[decay_index], 0, coverage) * F.coalesce(
        "growth", F.lit(global_growth)
    )
    return join(features, growth_df, ["segment"], right_size=errors.size).select(
        F.col("key").alias(history.columns[0]),
        "history_rows",
        _approx_poisson_median(rate).alias("predicted_rows"),
    )


def _period_counts(history: DataFrame, last_day: int, period_days: int) -> DataFrame:
    """Count each key's rows in total, in the period ending on ``last_day``, and per period age (``periods``)."""
    return (
        history.toDF("key", "day")
        .filter(f"key IS NOT NULL AND day <= {last_day}")
        .groupBy("key", F.expr(f"({last_day} - day) div {period_days} AS age"))
        .count()
        .groupBy("key")
        .agg(
            F.expr("sum(count) AS history_rows"),
            F.expr("sum(if(age = 0, count, 0)) AS last_rows"),
            F.expr("sort_array(collect_list(struct(count, age)), false) AS periods"),
        )
    )


def _backtest(features: DataFrame, coverage: list[float]) -> DataFrame:
    """Compute the total absolute error on the latest period for each segment and decay/growth candidate."""
    rates = F.array(*(_estimate_rate(decay, 1, coverage) for decay in _DECAY_FACTORS))
    error = F.abs(_approx_poisson_median(F.expr("rate * growth")) - F.col("last_rows"))
    return (
        features.filter("history_rows > last_rows")
        .select("segment", "last_rows", F.posexplode(rates).alias("fade_no", "rate"))
        .select(
            "*",
            F.posexplode(constant_array(_GROWTH_FACTORS, "double")).alias(
                "growth_no", "growth"
            ),
        )
        .groupBy("segment", "fade_no", "growth_no", "growth")
        .agg(F.sum(error).alias("error"), F.expr("count(*) AS keys"))
    )


def _estimate_rate(decay: float, min_age: int, coverage: list[float]) -> Column:
    """Estimate rows per period as an exponentially weighted mean over periods of age ``min_age`` or older."""
    window_coverage = coverage[min_age:]
    if not window_coverage:
        return F.lit(0.0)
    periods = f"filter(periods, period -> period.age >= {min_age})"
    count = "period.count"
    if decay and len(window_coverage) > 2:
        # Cap counts far above the key's median so that a spike counts only as a busy period.
        count = "least(period.count, 2 * usual + 20)"
    weight = f"pow({decay}D, period.age - {min_age})"
    total = f"aggregate({periods}, 0D, (total, period) -> total + {count} * {weight})"
    weighted_sum = f"transform(array(coalesce(get({periods}, {(len(window_coverage) - 1) // 2}).count, 0)), usual -> {total})[0]"
    return F.expr(weighted_sum) / sum(
        decay**age * fraction for age, fraction in enumerate(window_coverage)
    )


def _approx_poisson_median(rate: Column) -> Column:
    """Approximate the Poisson median, which is the forecast that minimizes absolute error."""
    return F.floor(rate + 1 / 3).cast("double")
