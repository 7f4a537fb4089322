"""Column expressions shared by the models, using only Spark's built-in functions."""
