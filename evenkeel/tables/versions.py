"""Metadata that defines a table version as a set of Parquet folders."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql.types import StructType

from evenkeel.operators.layout import OVERSIZED_FILE_RATIO, SMALL_FILE_RATIO, Layout
from evenkeel.tables.file_sets import FileSet


@dataclass(frozen=True)
class BatchId:
    """Idempotency key for a batch: its sender and a monotonically increasing batch number."""

    sender: str
    batch_no: int


class LateBatchError(ValueError):
    """Raised when an unapplied batch arrives out of order and would overwrite the changes of a later batch."""


@dataclass(frozen=True)
class Folder:
    """The output of one Spark write: its active ``files`` and the number of files, rows and bytes written."""

    name: str
    files: FileSet
    written: int
    rows: int
    bytes: int


@dataclass(frozen=True)
class Change:
    """A table operation and its row and file metrics."""

    operation: str
    batch_no: int | None = None
    source_rows: int = 0
    updated_rows: int = 0
    inserted_rows: int = 0
    files_replaced: int = 0
    files_written: int = 0
    rows_written: int = 0
    bytes_written: int = 0


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``applied`` tracks each sender's applied batch numbers as inclusive [first, last] ranges."""

    number: int
    schema: StructType
    layout: Layout
    change: Change
    folders: tuple[Folder, ...] = ()
    total_rows: int = 0
    applied: dict[str, list[list[int]]] = field(default_factory=dict)
    published_at: str | None = None

    @property
    def files(self) -> FileSet:
        return FileSet(
            {
                name: bits
                for folder in self.folders
                for name, bits in folder.files.series.items()
            }
        )

    @property
    def file_count(self) -> int:
        return len(self.files)

    @property
    def bytes_per_row(self) -> float | None:
        """Average stored size of a row, or None for an empty table."""
        row_count = sum(folder.rows for folder in self.folders)
        return (
            sum(folder.bytes for folder in self.folders) / row_count
            if row_count
            else None
        )

    @property
    def file_size(self) -> int:
        """Target file size in bytes."""
        return self.layout.file_size

    @property
    def size_flags(self) -> tuple[str, str]:
        """SQL expressions flagging ``small`` and ``oversized`` files. Well-compressed files with many rows are not small."""
        target_rows = self.file_size / (self.bytes_per_row or 1)
        return (
            f"file_bytes < {SMALL_FILE_RATIO * self.file_size} AND row_count < {SMALL_FILE_RATIO * target_rows} AS small",
            f"file_bytes > {OVERSIZED_FILE_RATIO * self.file_size} AND row_count > 1 AS oversized",
        )

    def emptied(self) -> Version:
        """Return an empty copy with the same schema and layout, to plan a write independently of existing files."""
        return replace(self, folders=(), total_rows=0)

    def last_batch(self, sender: str) -> int | None:
        """Return the highest batch number applied for ``sender``, or None if there is none."""
        return self.applied[sender][-1][1] if sender in self.applied else None

    def has_applied(self, delivery: BatchId | None) -> bool:
        """Return whether the batch has already been applied.

        Raises ``LateBatchError`` if it has not, but a later batch from the same sender has.
        """
        ranges = self.applied.get(delivery.sender, []) if delivery else []
        if any(first <= delivery.batch_no <= last for first, last in ranges):
            return True
        if ranges and delivery.batch_no < ranges[-1][1]:
            next_applied = next(
                first for first, _ in ranges if first > delivery.batch_no
            )
            raise LateBatchError(
                f"batch {delivery.batch_no} of {delivery.sender} comes after batch {next_applied}; "
                "restore the version before that one and deliver the batches in order"
            )
        return False

    def successor(
        self,
        change: Change,
        written: Folder | None = None,
        replaced: FileSet = FileSet(),
        delivery: BatchId | None = None,
    ) -> Version:
        """Build the next version, adding ``written`` and dropping the ``replaced`` files and any folders left empty."""
        pruned_folders = (
            replace(folder, files=folder.files - replaced) for folder in self.folders
        )
        active_folders = tuple(folder for folder in pruned_folders if folder.files)
        metrics = {"files_replaced": len(replaced)}
        if written and written.rows:
            active_folders = (*active_folders, written)
            metrics |= {
                "files_written": written.written,
                "rows_written": written.rows,
                "bytes_written": written.bytes,
            }
        return replace(
            self,
            number=self.number + 1,
            change=replace(
                change, batch_no=delivery.batch_no if delivery else None, **metrics
            ),
            folders=active_folders,
            total_rows=self.total_rows + change.inserted_rows,
            applied=self._applied_with(delivery) if delivery else self.applied,
            published_at=None,
        )

    def _applied_with(self, delivery: BatchId) -> dict[str, list[list[int]]]:
        ranges = list(self.applied.get(delivery.sender, []))
        first = delivery.batch_no
        if ranges and ranges[-1][1] == delivery.batch_no - 1:
            first, _ = ranges.pop()
        return self.applied | {delivery.sender: [*ranges, [first, delivery.batch_no]]}

    def to_json(self) -> str:
        folders = [
            {**vars(folder), "files": folder.files.to_json()} for folder in self.folders
        ]
        return json.dumps(
            {**asdict(self), "schema": self.schema.jsonValue(), "folders": folders}
        )

    @classmethod
    def from_json(cls, text: str) -> Version:
        record = json.loads(text)
        folders = (
            {**folder, "files": FileSet.from_json(folder["files"])}
            for folder in record["folders"]
        )
        parsed = {
            "schema": StructType.fromJson(record["schema"]),
            "layout": Layout(**record["layout"]),
            "change": Change(**record["change"]),
            "folders": tuple(Folder(**folder) for folder in folders),
        }
        return cls(**{**record, **parsed})
