"""Helpers for comparing DataFrames with each other, with Python rows and with DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.sources.inputs import SCHEMAS


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(data: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row, treating NaN values as equal."""
    rows = collect_rows(data) if isinstance(data, DataFrame) else data
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def sort_key(value: object) -> tuple:
    """Return a sort key that matches Spark's ordering: nulls first, NaN last."""
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def query(sql: str, input_dir: str | Path) -> pa.Table:
    """Run SQL on DuckDB, registering each input table found in the directory as a view."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str | Path) -> None:
    """Assert that column names, types and rows match DuckDB. Doubles use a tolerance, as summation order may vary."""
    actual, expected = result_df.toArrow(), query(sql, input_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_order = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_order), expected.sort_by(sort_order)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            mismatches = [
                pair
                for pair in pairs
                if not _values_match(*pair, exactly=name not in double_columns)
            ]
            assert (
                not mismatches
            ), f"{len(mismatches)} values of {name} differ, such as {mismatches[:3]}"


def _values_match(actual: object, expected: object, *, exactly: bool) -> bool:
    if sort_key(actual) == sort_key(expected):
        return True
    return (
        not exactly
        and None not in (actual, expected)
        and math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    )


def write_input(
    input_dir: Path, table_name: str, rows: Sequence[Sequence], file_stem: str = "rows"
) -> None:
    """Write rows to a single Parquet file in an input table's directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{file_stem}.parquet"
    )


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_per_task(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
