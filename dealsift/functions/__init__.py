"""Column expressions that parse or format individual values using Spark's built-in functions."""
