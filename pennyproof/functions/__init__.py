"""Column expressions for money, text and JSON, using only Spark built-in functions."""
