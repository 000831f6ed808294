"""Partition a table into cells with a k-d tree, splitting at the exact median of each key in turn.

Unlike a grid, this can subdivide a hot key, because it falls back to the next key when one cannot be split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.arrays import constant_array
from evenkeel.operators.ranges import exact_cuts, unpivot_axes, with_buckets
from evenkeel.sources.workspace import materialize

WEIGHT = "weight"

# Checkpoint the active points after this many steps to keep each step's query plan small.
_STEPS_PER_CHECKPOINT = 7


@dataclass
class Cell:
    """A k-d tree node. Once split, rows above ``cut`` go to ``low_child + 1`` and all others to ``low_child``.

    ``uncut`` holds the axes that cannot be split because no row in the cell is above the median. ``doubtful`` holds
    the axes that could not be split in an ancestor.
    """

    path: str
    rows: int
    doubtful: frozenset[int] = frozenset()
    uncut: frozenset[int] = frozenset()
    axis: int | None = None
    cut: int | None = None
    low_child: int | None = None

    @property
    def depth(self) -> int:
        return len(self.path) - 1

    def axes_to_measure(self, num_axes: int) -> list[int]:
        """Return the next split axis in round-robin order, plus a fallback after each ``doubtful`` axis.

        Measuring fallbacks up front avoids an extra pass when a split fails.
        """
        candidates = []
        for axis in ((self.depth + offset) % num_axes for offset in range(num_axes)):
            if axis not in self.uncut:
                candidates.append(axis)
                if axis not in self.doubtful:
                    break
        return candidates


def weighted_points(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct combination of integer keys as ``WEIGHT``. This is the only scan of ``df``."""
    keys_df = df.select(*(F.col(key).cast("bigint") for key in keys))
    return materialize(keys_df.groupBy(*keys).agg(F.count("*").alias(WEIGHT)))


def plan_cells(points: DataFrame, keys: Sequence[str], num_parts: int) -> list[Cell]:
    """Build a k-d tree from ``weighted_points``, splitting every cell with more than 1 / ``num_parts`` of the rows.

    Cells are split at the lower median of a key chosen by depth, falling back to the next key with a row above its
    median. A cell with no such key remains a leaf. All pending cells (fewer than ``num_parts``) are measured in one
    job, and only their medians are collected to the driver.
    """
    point_count, total_rows = points.selectExpr(
        "count(*)", f"coalesce(sum({WEIGHT}), 0)"
    ).first()
    points = with_buckets(points, keys, point_count).withColumn("_cell", F.lit(0))
    cells = [Cell("r", total_rows)]
    steps_since_checkpoint = _STEPS_PER_CHECKPOINT
    while pending := _pending_split_axes(cells, len(keys), total_rows // num_parts):
        axis_mask = [
            axis in pending.get(cell_id, ())
            for cell_id in range(len(cells))
            for axis in range(len(keys))
        ]
        is_pending = constant_array(
            (cell_id in pending for cell_id in range(len(cells))), "boolean"
        )
        active_points = _descend_tree(
            points, keys, cells, _STEPS_PER_CHECKPOINT
        ).filter(F.get(is_pending, "_cell"))
        if steps_since_checkpoint == _STEPS_PER_CHECKPOINT:
            points = active_points = materialize(active_points)
            steps_since_checkpoint = 0
        is_candidate_axis = F.get(
            constant_array(axis_mask, "boolean"),
            F.col("_cell") * len(keys) + F.col("axis"),
        )
        unpivoted_df = unpivot_axes(active_points, keys, "_cell", WEIGHT).filter(
            is_candidate_axis
        )
        medians_df = exact_cuts(unpivoted_df, point_count, 2, ["_cell"], WEIGHT)
        medians = {
            (row["_cell"], row["axis"]): (row["value"], row["rows_above"])
            for row in medians_df.collect()
        }
        for cell_id, axes in pending.items():
            _split(
                cells,
                cells[cell_id],
                {axis: medians.get((cell_id, axis), (None, 0)) for axis in axes},
            )
        steps_since_checkpoint += 1
    return cells


def with_cell(
    df: DataFrame, keys: Sequence[str], cells: Sequence[Cell], output_col: str = "path"
) -> DataFrame:
    """Add a column with the path of each row's leaf cell."""
    assigned_df = _descend_tree(
        df.withColumn("_cell", F.lit(0)), keys, cells, cells[-1].depth
    )
    paths = constant_array((cell.path for cell in cells), "string")
    return assigned_df.withColumn(output_col, F.get(paths, "_cell")).drop("_cell")


def _pending_split_axes(
    cells: Sequence[Cell], num_axes: int, max_rows: int
) -> dict[int, list[int]]:
    """Map the index of each oversized leaf cell to its candidate split axes, omitting cells that have none."""
    oversized = (
        (cell_id, cell)
        for cell_id, cell in enumerate(cells)
        if cell.rows > max_rows and not cell.low_child
    )
    return {
        cell_id: candidates
        for cell_id, cell in oversized
        if (candidates := cell.axes_to_measure(num_axes))
    }


def _split(
    cells: list[Cell], cell: Cell, medians: dict[int, tuple[int | None, int]]
) -> None:
    """Split ``cell`` on the first axis with rows above its median, appending the children to ``cells``."""
    for axis, (median, rows_above) in medians.items():
        if rows_above:
            cell.axis, cell.cut, cell.low_child = axis, median, len(cells)
            failed_axes = cell.doubtful | cell.uncut
            cells += [
                Cell(cell.path + "0", cell.rows - rows_above, failed_axes),
                Cell(cell.path + "1", rows_above, failed_axes),
            ]
            return
        cell.uncut |= {axis}


def _descend_tree(
    points: DataFrame, keys: Sequence[str], cells: Sequence[Cell], levels: int
) -> DataFrame:
    """Move every row down the tree by up to ``levels`` levels.

    The tree is passed as constant arrays, so the generated code is the same for any tree and is compiled only once.
    """
    tree = {
        "_axes": constant_array((cell.axis for cell in cells), "int"),
        "_cuts": constant_array((cell.cut for cell in cells), "bigint"),
        "_lows": constant_array(
            (cell.low_child or cell_id for cell_id, cell in enumerate(cells)), "int"
        ),
    }
    when_clauses = " ".join(
        f"WHEN {axis} THEN `{key}`" for axis, key in enumerate(keys)
    )
    next_cell = F.expr(
        f"_lows[_cell] + if(CASE _axes[_cell] {when_clauses} END > _cuts[_cell], 1, 0)"
    )
    points = points.withColumns(tree)
    for _ in range(levels):
        points = points.withColumn("_cell", next_cell)
    # The explode blocks predicate pushdown, which would otherwise multiply a filter's size at every level.
    return points.withColumn("_cell", F.expr("explode(array(_cell))")).drop(*tree)
