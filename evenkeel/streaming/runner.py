"""Run a streaming query that writes to a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from evenkeel.sources.storage import join_path
from evenkeel.sources.workspace import materialize, get_checkpoint_dir
from evenkeel.tables.table import Table
from evenkeel.tables.versions import BatchId


def start_stream(
    stream_df: DataFrame,
    table: Table,
    name: str,
    write_batch: Callable[[DataFrame, BatchId], object],
    *,
    stateful: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch: new rows, or updated results if ``stateful``.

    The checkpoint is stored under ``name`` in the table directory, since the two are only valid together.
    The query stops once it has caught up, unless ``every`` sets a trigger interval such as ``"1 minute"``.
    """
    get_checkpoint_dir(table.spark)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # State only advances when a micro-batch is fully evaluated, so materialize it even if the table skips it.
        write_batch(
            materialize(batch_df) if stateful else batch_df,
            BatchId(f"stream {name}", batch_number),
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update" if stateful else "append")
        .option("checkpointLocation", join_path(table.path, "streams", name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
