"""Runnable jobs. Each takes a SparkSession and the folder of input tables
(plus paths for outputs where a job writes) and returns a DataFrame."""
