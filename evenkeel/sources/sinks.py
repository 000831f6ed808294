"""A no-op sink that fully evaluates a DataFrame without writing output."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_noop(df: DataFrame, *aggregates: Column) -> dict[str, Any]:
    """Evaluate and discard every row and column, avoiding the column pruning that ``count()`` allows.

    Return the row count under the key ``rows`` along with the named ``aggregates``, all computed in the same pass.
    """
    observation = Observation()
    df.observe(observation, F.expr("count(*) AS rows"), *aggregates).write.format(
        "noop"
    ).mode("overwrite").save()
    return observation.get
