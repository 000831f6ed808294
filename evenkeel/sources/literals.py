"""Create small DataFrames, such as reports and lookup tables, from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation. Using Arrow gives Spark size statistics and avoids starting a Python worker."""
    return spark.createDataFrame(*to_arrow_table(rows, schema))


def to_arrow_table(
    rows: Iterable[Sequence], schema: str | StructType
) -> tuple[pa.Table, StructType]:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
