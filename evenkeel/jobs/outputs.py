"""Output directory for the tables and reports of a single job run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators.layout import Layout
from evenkeel.sources.storage import join_path
from evenkeel.sources.workspace import new_checkpoint_path
from evenkeel.tables.table import Table


class OutputTables:
    """Tables under ``output_dir``, which defaults to a new subdirectory of the session's shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.folder = str(output_dir) if output_dir else new_checkpoint_path(spark)

    def table(self, name: str) -> Table:
        return Table(self.spark, join_path(self.folder, name))

    def store(
        self, name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back. Reruns replace the data, so they add no duplicates."""
        table = self.table(name)
        return table.read(table.overwrite(df, layout))

    def report(self, name: str, df: DataFrame) -> None:
        """Write an auxiliary job output to the ``reports/<name>`` table."""
        self.store(join_path("reports", name), df)
