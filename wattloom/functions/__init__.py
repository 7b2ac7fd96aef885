"""Column expressions built only from Spark built-ins, so they run inside generated code."""
