"""Column expressions for cases where Spark built-ins would fail or return misleading results."""
