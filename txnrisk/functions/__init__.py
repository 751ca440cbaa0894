"""Column expressions that run in the JVM and work on batch and streaming DataFrames in any session time zone."""
