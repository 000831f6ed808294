"""Row-level expressions for size estimation, null key checks, hashing and salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from evenkeel.jvm import logical_operator_names

# Size in bytes of each fixed-width type, keyed by type name.
FIXED_WIDTHS = {
    "void": 0,
    "boolean": 1,
    "byte": 1,
    "short": 2,
    "integer": 4,
    "float": 4,
    "date": 4,
    "yearmonthinterval": 4,
    "long": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
    "daytimeinterval": 8,
    "decimal": 16,
}

_ROW_WISE_OPERATORS = {
    "Project",
    "Filter",
    "Generate",
    "Join",
    "SubqueryAlias",
    "ResolvedHint",
}


def row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed size of a row in bytes.

    Fixed-width values count even when null; arrays and maps are measured by their JSON length.
    """
    return F.expr(
        " + ".join(
            [
                "0L",
                *(_value_bytes(f"`{field.name}`", field.dataType) for field in schema),
            ]
        )
    )


def _value_bytes(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "0",
                *(
                    _value_bytes(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}), 0)"
    return str(
        FIXED_WIDTHS.get(
            data_type.typeName(), f"coalesce(octet_length(to_json({value})), 0)"
        )
    )


def any_null(columns: Sequence[str]) -> Column:
    """Check whether any key column is null, in which case the row cannot match in an equi-join."""
    return F.expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. Spark's hash skips nulls, so each column's null indicator is hashed as well."""
    return F.expr(
        f"xxhash64({', '.join(f'`{column}`, `{column}` IS NULL' for column in columns)})"
    )


def row_salt(df: DataFrame) -> Column:
    """Return a salt that evenly distributes rows with the same key, including exact duplicates.

    Hashes the row's values, its input partition ID and, for Parquet sources, its row index in the file. The salt does
    not depend on arrival order, so a retried task assigns every row to the same partition as before.
    """
    scalar_columns = [
        f"`{field.name}`"
        for field in df.schema
        if field.dataType.typeName() in {*FIXED_WIDTHS, "string"}
    ]
    return F.xxhash64(
        F.spark_partition_id(), *_file_position_columns(df), *scalar_columns
    )


def _file_position_columns(df: DataFrame) -> list[Column]:
    """Return the file row index column in a list, or an empty list if it is unavailable or nondeterministic.

    Operators such as ``distinct`` may keep a different source row on retry, which would change the index.
    """
    *operators, source = logical_operator_names(df)
    if source != "LogicalRelation" or not _ROW_WISE_OPERATORS.issuperset(operators):
        return []
    try:
        return [df["_metadata.row_index"]]
    except AnalysisException:
        return []
