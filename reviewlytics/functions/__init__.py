"""Column expressions built from Spark SQL functions; none of them starts a Python worker."""
