"""Runnable jobs: each takes a Spark session and the lakehouse root and returns a DataFrame."""
