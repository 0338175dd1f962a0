"""Column expressions built from native Spark functions, all independent of the session time zone."""
