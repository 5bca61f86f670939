"""Read-only analyses of sources, prepared tables, loaded data and run logs."""
