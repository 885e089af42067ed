"""Catalog of the tables shared by all jobs, stored under one root directory."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import SparkSession

from cupel.sources.files import HadoopFileSystem
from cupel.sources.table import Table


class Lake:
    """The data lake layers under ``root``. Stages exchange data only through these tables."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.file_format = file_format

        self.bronze = self.table("bronze")
        self.silver = self.table("silver")
        self.quarantine = self.table("quarantine")
        self.dq_metrics = self.table("dq_metrics")
        self.daily_revenue = self.table("gold/daily_revenue")
        self.quarantine_metrics = self.table("gold/quarantine_metrics")

        self.rejected_lines = self.table("audit/rejected_lines")
        self.landed_files = self.table("audit/landed_files")
        self.load_verdicts = self.table("audit/load_verdicts")
        self.held_loads = self.table("audit/held_loads")
        self.removed_loads = self.table("audit/removed_loads")
        self.changed_verdicts = self.table("audit/changed_verdicts")

    def table(self, name: str) -> Table:
        """Return the table at the given path relative to the root."""
        return Table(self.spark, f"{self.root}/{name}", self.file_format)

    def labels(self, scorer_name: str) -> Table:
        """Return the label store for the given scorer."""
        return self.table(f"labels/{quote(scorer_name, safe='')}")

    def report(self, name: str) -> Table:
        """Return the table for the named monitoring report."""
        return self.table(f"reports/{name}")

    def reports(self) -> list[Table]:
        return self._tables_in("reports")

    def label_stores(self) -> list[Table]:
        return self._tables_in("labels")

    def layers(self) -> dict[str, Table]:
        """Return the lake's predefined tables by name, starting with bronze."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def create_views(self) -> None:
        """Register the current snapshot of each existing layer as a temporary view of the same name."""
        for name, table in self.layers().items():
            if table.exists():
                table.read().createOrReplaceTempView(name)

    def reset(self) -> None:
        """Clear every layer and report. Label stores are kept, as labels depend only on the text."""
        # Clear bronze last so that an interrupted reset still triggers the already-loaded check.
        for table in (*self.reports(), *reversed(self.layers().values())):
            table.clear()

    def _tables_in(self, directory: str) -> list[Table]:
        names = HadoopFileSystem(self.spark, self.root).names(
            f"{self.root}/{directory}"
        )
        return [
            self.table(f"{directory}/{name[1:]}")
            for name in names
            if name.startswith("_")
        ]
