"""Upsert a batch into a stored table, rewriting as few files as possible.

If the table's layout includes the merge key, files are first pruned by their min/max bounds. A single scan of the
key columns then finds the files with matching rows, and only those are rewritten. When the batch is small enough
to broadcast, the rows in those files are not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from evenkeel.operators.dedup import deduplicate_by_key
from evenkeel.operators.layout import (
    OVERSIZED_FILE_RATIO,
    TARGET_FILE_SIZE,
    apply_layout,
)
from evenkeel.operators.upsert import (
    INSERTED,
    UPDATED,
    get_matched_rows,
    get_rows_to_insert,
    apply_updates,
    check_merge_conflicts,
)
from evenkeel.plans.shuffle import max_sortable_rows
from evenkeel.plans.sizes import (
    UPSERT_BROADCAST_LIMIT,
    Size,
    SizedFrame,
    can_broadcast,
    materialize_with_size,
)
from evenkeel.plans.tuning import Settings, scan_partitions
from evenkeel.tables.file_sets import FileSet
from evenkeel.tables.lookup import find_candidate_files
from evenkeel.tables.sizing import plan_files
from evenkeel.tables.table import FILE_ID, Table, conform_to_schema
from evenkeel.tables.versions import Change, BatchId, Version


@dataclass(frozen=True)
class MergeRule:
    """Options for matching batch rows to table rows and merging them.

    ``keys``: the merge key columns, or a mapping from each table key column to its name in the batch.
    ``condition``: SQL predicate on table rows. Rows that fail it never match, so they are never overwritten.
    ``update``: update matched table rows with the batch values. ``insert``: insert unmatched batch rows.
    ``prefer``: deduplicate the batch, keeping the greatest row per key by these columns, which need not be in the
    table. If unset, duplicates are rejected when they would update a row, and are otherwise all inserted.
    ``nulls_match``: compare keys with null-safe equality. By default null keys never match, as in a join.
    ``rewrite_all``: rewrite every file in one outer join. Saves the file search if the batch touches all files anyway.
    """

    keys: Sequence[str] | Mapping[str, str]
    prefer: Sequence[str] | None = None
    update: bool = True
    insert: bool = True
    nulls_match: bool = False
    condition: str | None = None
    rewrite_all: bool = False


def merge_into(
    table: Table, batch: DataFrame, rule: MergeRule, batch_id: BatchId | None = None
) -> Version:
    """Upsert the batch and publish the next version. This is a no-op if ``batch_id`` has already been applied."""
    base = table.version()
    if base.has_applied(batch_id):
        return base
    return table.publish(write_merge(table, base, batch, rule, batch_id))


def write_merge(
    table: Table,
    base: Version,
    batch: DataFrame,
    rule: MergeRule,
    batch_id: BatchId | None = None,
) -> Version:
    """Write the files for an upsert and return the uncommitted version to pass to ``table.publish``."""
    if isinstance(rule.keys, Mapping):
        batch = batch.withColumns(
            {
                target_col: F.col(source_col)
                for target_col, source_col in rule.keys.items()
            }
        )
    if rule.prefer is not None:
        batch = deduplicate_by_key(batch, rule.keys, rule.prefer)
    # Materialize the batch so that the file search and the rewrite see the same rows.
    staged = materialize_with_size(conform_to_schema(batch, base.schema))
    merge = _MergeOperation(table, base, staged, rule)
    merged_df, replaced = merge.rewrite()

    metrics = Observation()
    count_exprs = (
        f"count_if({UPDATED}) AS updated_rows",
        f"count_if({INSERTED}) AS inserted_rows",
    )
    observed_df = merged_df.observe(metrics, *map(F.expr, count_exprs)).select(
        *base.schema.names
    )
    written = table.write(observed_df, base, merge.row_limit)
    return base.successor(
        Change("MERGE", source_rows=staged.size.rows, **metrics.get),
        written,
        replaced,
        batch_id,
    )


class _MergeOperation:
    """Merges one batch into the candidate files of a table version."""

    def __init__(self, table: Table, base: Version, batch: SizedFrame, rule: MergeRule):
        self.table = table
        self.base = base
        self.rule = rule
        self.keys = ["_key"] if rule.nulls_match else list(rule.keys)
        if rule.condition:
            self.keys.append("_eligible")
        keyed_size = (
            Size(batch.size.rows, 2 * batch.size.bytes)
            if rule.nulls_match
            else batch.size
        )
        self.batch = SizedFrame(self._keyed(batch.rows, "true"), keyed_size)
        self.insert_size, self.row_limit = batch.size, 0
        self.broadcast = can_broadcast(table.spark, keyed_size, UPSERT_BROADCAST_LIMIT)
        self.files = find_candidate_files(
            table, base, batch.rows, list(rule.keys), nulls_match=rule.nulls_match
        )

    def rewrite(self) -> tuple[DataFrame, FileSet]:
        """Return the rows to write, with their update and insert flags, and the files they replace."""
        if not self.files:
            return self._inserts(None), FileSet()
        if self.rule.update and self.rule.prefer is None:
            check_merge_conflicts(self._read(self.files), self.batch.rows, self.keys)
        if self.rule.update and self.rule.rewrite_all:
            how = "full" if self.rule.insert else "left"
            return (
                self._rearranged(
                    apply_updates(
                        self._read(self.base.files), self.batch, self.keys, how
                    )
                ),
                self.base.files,
            )
        matched_keys, touched_files = self._search()
        inserts_df = self._inserts(matched_keys)
        return (
            self._updated(touched_files).unionByName(inserts_df)
            if touched_files
            else inserts_df
        ), touched_files

    def _search(self) -> tuple[SizedFrame, FileSet]:
        """Find the matched keys and the files to update in a single scan, using a grouping set for each."""
        target_df = self._keyed(
            self.table.scan(self.base, self.files), self.rule.condition
        ).select(*self.keys, "_path")
        matched_df = get_matched_rows(
            target_df if self.broadcast else target_df.distinct(), self.batch, self.keys
        )
        grouped = materialize_with_size(
            matched_df.groupingSets([self.keys, ["_path"]], *self.keys, "_path")
            .count()
            .drop("count")
        )
        matched_keys = SizedFrame(
            grouped.rows.filter("_path IS NULL").select(*self.keys), grouped.size
        )
        files_df = grouped.rows.filter("_path IS NOT NULL").selectExpr(
            f"{FILE_ID} AS file"
        )
        return matched_keys, FileSet.of(files_df) if self.rule.update else FileSet()

    def _updated(self, touched_files: FileSet) -> DataFrame:
        # If the table has a layout, use one task per file so that each rewritten file keeps its key range.
        max_file_bytes = int(
            OVERSIZED_FILE_RATIO * max(self.base.file_size, TARGET_FILE_SIZE)
        )
        scan_settings = (
            scan_partitions(max_file_bytes, combine=False)
            if self.base.layout.columns
            else None
        )
        df = apply_updates(
            self._read(touched_files, scan_settings), self.batch, self.keys, "left"
        )
        # A shuffle join breaks the layout, and updating the split column can move a row to another partition.
        preserves_layout = self.broadcast and self.base.layout.split_by in (
            None,
            *self.rule.keys,
        )
        return df if preserves_layout else self._rearranged(df)

    def _inserts(self, matched_keys: SizedFrame | None) -> DataFrame:
        df = get_rows_to_insert(self.batch.rows, matched_keys, self.keys)
        if not self.rule.insert:
            return df.limit(0)
        if not self.base.layout.columns:
            return df
        needs_sizing = matched_keys and self.insert_size.bytes > self.base.file_size
        return (
            self._rearranged(df)
            if needs_sizing
            else self._arranged(df, self.insert_size)
        )

    def _rearranged(self, df: DataFrame) -> DataFrame:
        """Apply the layout to a DataFrame of unknown size, materializing it first because it is read repeatedly."""
        if not self.base.layout.columns:
            return df
        staged = materialize_with_size(df)
        return self._arranged(staged.rows, staged.size)

    def _arranged(self, df: DataFrame, size: Size) -> DataFrame:
        plan = plan_files(df, self.base, size)
        if self.base.layout.cluster_by:
            # Cap rows per file: one task sorts each file, and highly compressible data is much larger in memory.
            plan = plan.within(max_sortable_rows(SizedFrame(df, size)))
        self.row_limit = self.row_limit or plan.row_limit
        return apply_layout(df, self.base.layout, plan)

    def _read(self, files: FileSet, scan_settings: Settings | None = None) -> DataFrame:
        return self._keyed(
            self.table.read(self.base, files, scan_settings), self.rule.condition
        )

    def _keyed(self, df: DataFrame, condition: str | None) -> DataFrame:
        """Add the join key columns that express the merge rule as a plain equi-join.

        Struct fields compare as equal when both are null, so wrapping the keys in a struct makes the join null-safe.
        Rows that fail the condition get a null in an extra join key, so they never match.
        """
        if self.rule.nulls_match:
            df = df.withColumn("_key", F.struct(*self.rule.keys))
        return (
            df.withColumn("_eligible", F.when(F.expr(condition), True))
            if self.rule.condition
            else df
        )
