"""Queries over the input tables. Each job takes `(spark, source)` and returns a DataFrame."""
