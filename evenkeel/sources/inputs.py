"""Read input tables with explicit schemas. Each is a file or directory at ``<input_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.storage import Storage, join_path

_SALES_FEED_SCHEMA = (
    "transaction_id bigint, customer_id bigint, order_id bigint, amount float, "
    "sold_at timestamp_ntz, load_date date, memo string"
)
_LEDGER_SCHEMA = (
    "customer_id bigint, transaction_id bigint, order_id bigint, amount float"
)

SCHEMAS = {
    "retail_sales": _SALES_FEED_SCHEMA,
    "key_account_sales": _SALES_FEED_SCHEMA,
    "customer_profiles": "customer_id bigint, c_0 float, c_1 float, c_2 float, c_3 float, c_4 float, segment string",
    "bulk_sales": "customer_id bigint, transaction_id bigint, order_id bigint, amount int",
    "bulk_customers": "customer_id bigint, c_0 int, c_1 int",
    "sales_ledger": _LEDGER_SCHEMA,
    "sales_batch": _LEDGER_SCHEMA,
    "sales_changes": f"change_id bigint, batch_no int, changed_at timestamp_ntz, {_LEDGER_SCHEMA}",
}

SALES_FEEDS = ("retail_sales", "key_account_sales")
LEDGER_COLUMNS = ("customer_id", "transaction_id", "order_id", "amount")
ID_COLUMNS = ("customer_id", "transaction_id", "order_id")
CUSTOMER_KEY = ("customer_id",)

# A backlog is processed in micro-batches of this many input bytes per core.
_STREAM_BYTES_PER_CORE = 512 * 2**20
# By default Spark ignores a file that arrives with a timestamp more than a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def input_path(input_dir: str, name: str) -> str:
    return join_path(input_dir, f"{name}.parquet")


def input_bytes(spark: SparkSession, input_dir: str) -> int:
    """Return the total on-disk size of the input tables present in ``input_dir``."""
    storage = Storage(spark, str(input_dir))
    return sum(
        storage.total_bytes(f"{name}.parquet")
        for name in SCHEMAS
        if storage.exists(f"{name}.parquet")
    )


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(input_dir, name))


def read_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read both sales feeds in a single scan, including duplicates."""
    return spark.read.schema(_SALES_FEED_SCHEMA).parquet(
        *(input_path(input_dir, name) for name in SALES_FEEDS)
    )


def stream_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming file source."""
    max_bytes_per_trigger = (
        _STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # The file source rejects a plain path to a single file, but accepts a glob matching a file or a directory.
    pattern = join_path(input_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=max_bytes_per_trigger, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(pattern)
