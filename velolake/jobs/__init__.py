"""Runnable jobs: each takes a SparkSession and the folder holding the landed and lake
tables, and returns the job's result as a DataFrame."""
