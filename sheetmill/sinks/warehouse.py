"""The root directory for all job output."""

from pyspark.sql import SparkSession

from sheetmill.scratch import scratch_path
from sheetmill.session import apply_workload_settings
from sheetmill.sinks.audit import AuditLog
from sheetmill.sinks.tables import StoredTable
from sheetmill.sinks.targets import TargetStore


class Warehouse:
    """A warehouse root directory on shared storage.

    Attributes:
        targets: The target tables defined in the job catalog.
        audit: The audit log of events from all runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_workload_settings(spark)
        self.root = str(root)
        self.targets = TargetStore(spark, self.path("targets"))
        self.audit = AuditLog(spark, self.path("audit"))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space that lasts for the lifetime of the application."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: str | None = None) -> StoredTable:
        return StoredTable(self.spark, self.path(name), schema)
