"""Column expressions and null fills, all built from Spark's own functions."""
