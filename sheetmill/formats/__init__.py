"""Low-level parsers that read a single file inside a Spark task. They use only the standard library."""
