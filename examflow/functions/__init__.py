"""Column helpers built from Spark's built-in expressions, plus small per-row Python helpers."""
