"""Union multiple feeds into one DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_labelled(feeds: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union all feeds by column name, keeping duplicates, and prepend ``label_col`` with each row's feed name."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label_col), "*") for name, df in feeds.items()),
    )


def consolidate(
    feeds: Mapping[str, DataFrame], schema: Mapping[str, str], label_col: str = "source"
) -> DataFrame:
    """Conform each feed to ``schema``, a mapping of column name to type, and union the results.

    Raises ``ValueError`` if a feed is missing a column, rather than filling it with nulls.
    """
    for name, df in feeds.items():
        if missing := [column for column in schema if column not in df.columns]:
            raise ValueError(f"feed {name} lacks the columns {', '.join(missing)}")
    cast_columns = [
        F.col(column).cast(data_type) for column, data_type in schema.items()
    ]
    return union_labelled(
        {name: df.select(*cast_columns) for name, df in feeds.items()}, label_col
    )
