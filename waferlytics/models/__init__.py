"""Spark ML pipelines that predict wafer yield from electrical test results."""
