"""Output sinks: Parquet tables, landing folders, SQL databases and the audit log."""
