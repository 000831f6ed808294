"""Estimate the rows per file for a target file size, so that a table with a layout only has to be written once."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from evenkeel.functions.draws import uniform
from evenkeel.operators.layout import FilePlan, Layout
from evenkeel.plans.sizes import Size
from evenkeel.sources.storage import Storage
from evenkeel.sources.workspace import new_checkpoint_path
from evenkeel.tables.versions import Version

# At this sample size, Parquet dictionary and footer overhead no longer distorts the estimate.
_SUFFICIENT_SAMPLE_ROWS = 1_000_000


def plan_files(df: DataFrame, base: Version, size: Size) -> FilePlan:
    """Plan the rows per file from the compressed row size in ``base``, or from a sample file if ``base`` is empty."""
    if size.bytes <= base.file_size or not base.layout.columns:
        return FilePlan(size.rows, max(size.rows, 1))
    output_df = df.select(*base.schema.names)
    bytes_per_row = base.bytes_per_row or _estimate_bytes_per_row(
        output_df, base.layout, size.rows, size.bytes / size.rows
    )
    return FilePlan(size.rows, math.ceil(base.file_size / bytes_per_row))


def _estimate_bytes_per_row(
    df: DataFrame, layout: Layout, row_count: int, initial_estimate: float
) -> float:
    """Measure bytes per row by writing a sample file sized from ``initial_estimate``, retrying if that is far too high.

    Sampling is by key, because rows with the same key are stored and compressed together. Falls back to row-level
    sampling when low cardinality or skew makes that sample much too small or too large.
    """
    target_rows = min(layout.file_size / initial_estimate, _SUFFICIENT_SAMPLE_ROWS)
    if target_rows >= row_count:
        return initial_estimate
    fraction = target_rows / row_count
    row_limit = math.ceil(2 * target_rows)
    sample_size = _write_sample(
        df.filter(uniform("trial", layout.columns[0]) < fraction).limit(row_limit),
        layout,
    )
    if not target_rows / 3 <= sample_size.rows < row_limit:
        sample_size = _write_sample(df.sample(fraction, seed=0), layout)
    measured = (
        sample_size.bytes / sample_size.rows if sample_size.rows else initial_estimate
    )
    if measured < initial_estimate / 4 and target_rows < _SUFFICIENT_SAMPLE_ROWS:
        return _estimate_bytes_per_row(df, layout, row_count, measured)
    return measured


def _write_sample(df: DataFrame, layout: Layout) -> Size:
    path = new_checkpoint_path(df.sparkSession)
    metrics = Observation()
    sort_cols = filter(None, [layout.split_by, *layout.cluster_by, *layout.skip_by])
    df.repartition(1).sortWithinPartitions(*sort_cols).observe(
        metrics, F.expr("count(*) AS rows")
    ).write.parquet(path)
    return Size(metrics.get["rows"], Storage(df.sparkSession, path).total_bytes(""))
