"""Jobs that optimize file layout so that later reads and upserts can skip most files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.jobs.ledger import (
    customer_clustered_layout,
    initialize_ledger,
    replay_changes,
)
from evenkeel.jobs.outputs import OutputTables
from evenkeel.operators.feeds import union_labelled
from evenkeel.operators.halving import WEIGHT, plan_cells, weighted_points, with_cell
from evenkeel.operators.layout import (
    TARGET_FILE_SIZE,
    Z_VALUE,
    FilePlan,
    Layout,
    apply_layout,
    key_bounds,
    with_z_order,
)
from evenkeel.operators.ordering import with_row_numbers_from_files
from evenkeel.operators.skipping import simulate_data_skipping
from evenkeel.plans.sizes import measure_size
from evenkeel.plans.tuning import tuned
from evenkeel.sources.inputs import LEDGER_COLUMNS, read_input, read_sales
from evenkeel.tables.inspection import file_report
from evenkeel.tables.maintenance import compact, compact_until_stable
from evenkeel.tables.recluster import recluster, repair_report

# Limit the rows per file in a daily load so that a large day is not written by a single task.
_ROWS_PER_LOADED_FILE = 500_000


def daily_load_compaction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the retail sales to separate files per load date, then compact them into files of about 64 MiB."""
    outputs = OutputTables(spark, output_dir)
    sales = outputs.table("sales")
    feed = read_input(spark, input_dir, "retail_sales")
    plan = FilePlan(feed.count(), _ROWS_PER_LOADED_FILE)
    # The date partitioning is not recorded in the table's layout, so compaction can merge files across dates.
    by_day = apply_layout(feed, Layout(split_by="load_date"), plan)
    with tuned(spark, {"spark.sql.files.maxRecordsPerFile": plan.row_limit}):
        loaded = sales.create(by_day, Layout(target_file_size=TARGET_FILE_SIZE))
    compacted = compact(sales)
    files = union_labelled(
        {"before": sales.file_sizes(loaded), "after": sales.file_sizes(compacted)},
        "stage",
    )
    outputs.report(
        "files",
        files.groupBy("stage").agg(
            F.expr("count(*) AS files"), F.expr("sum(file_bytes) AS bytes")
        ),
    )
    return sales.read(compacted)


def clustered_file_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    target_file_size: int = TARGET_FILE_SIZE,
) -> DataFrame:
    """Write the ledger clustered by customer, and report each file's row count, min/max customer ID and size."""
    ledger = initialize_ledger(
        OutputTables(spark, output_dir),
        input_dir,
        customer_clustered_layout(target_file_size),
    )
    compact_until_stable(ledger)
    return file_report(ledger, "customer_id")


def two_key_zorder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    target_file_size: int = TARGET_FILE_SIZE,
) -> DataFrame:
    """Write the ledger Z-ordered by customer and order to enable data skipping on either key."""
    cell_columns = {"customer_id": "customer_cell", "order_id": "order_cell"}
    df = read_input(spark, input_dir, "sales_ledger")
    size = measure_size(df)
    z_ordered = with_z_order(df, cell_columns, bits=8, row_count=size.rows)
    ledger = OutputTables(spark, output_dir).table("ledger")
    layout = Layout(
        cluster_by=(Z_VALUE,),
        skip_by=tuple(cell_columns),
        target_file_size=target_file_size,
    )
    ledger.overwrite(
        z_ordered.withColumn(Z_VALUE, F.col(Z_VALUE).cast("int")), layout, size
    )
    return ledger.read(compact_until_stable(ledger))


def file_skipping_report(
    spark: SparkSession, input_dir: str, *, blocks: int = 100
) -> DataFrame:
    """Report which ledger blocks the batch would scan with the ledger clustered by transaction versus by customer."""
    ledger, batch = (
        read_input(spark, input_dir, name) for name in ("sales_ledger", "sales_batch")
    )
    return simulate_data_skipping(
        ledger, ("transaction_id", "customer_id"), blocks, batch, "customer_id"
    )


def sorted_sales_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    target_file_size: int = TARGET_FILE_SIZE,
) -> DataFrame:
    """Write both sales feeds globally sorted across files in filename order, and number the rows in that order."""
    sales = read_sales(spark, input_dir).select(*LEDGER_COLUMNS)
    layout = Layout(cluster_by=LEDGER_COLUMNS, target_file_size=target_file_size)
    exported = OutputTables(spark, output_dir).store("sales", sales, layout)
    return with_row_numbers_from_files(exported).select("position", *LEDGER_COLUMNS)


def recursive_layout_split(
    spark: SparkSession, input_dir: str, *, parts: int = 100
) -> DataFrame:
    """Plan a layout by recursively bisecting the ledger, alternating between customer and order.

    Splitting continues until no cell holds more than 1 / ``parts`` of the rows.
    """
    keys = ("customer_id", "order_id")
    points = weighted_points(read_input(spark, input_dir, "sales_ledger"), keys)
    agg_exprs = (f"sum({WEIGHT}) AS row_count", *key_bounds(keys))
    cells = (
        with_cell(points, keys, plan_cells(points, keys, parts))
        .groupBy("path")
        .agg(*map(F.expr, agg_exprs))
    )
    return cells.drop(*(f"null_{key}" for key in keys))


def recluster_after_upserts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    target_file_size: int = TARGET_FILE_SIZE,
) -> DataFrame:
    """Replay all changes into a clustered ledger, then recluster the files whose layout has degraded.

    Returns one row per file with its status ('kept', 'replaced' or 'written') and the reason for any replacement.
    """
    ledger = initialize_ledger(
        OutputTables(spark, output_dir),
        input_dir,
        customer_clustered_layout(target_file_size),
        resume=True,
    )
    replay_changes(ledger, read_input(spark, input_dir, "sales_changes"))
    previous_version = ledger.version()
    return repair_report(ledger, previous_version, recluster(ledger)).drop("file")
