"""Batch jobs. Each takes a SparkSession and the source table directory and returns a DataFrame."""
