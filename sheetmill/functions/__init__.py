"""Column functions. All use built-in Spark expressions, so data stays in the JVM."""
