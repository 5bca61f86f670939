"""End-to-end batch jobs that read sources, write to a warehouse and record an audit trail."""
