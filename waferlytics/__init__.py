"""Semiconductor process analytics on Apache Spark.

Builds hourly tables and an equipment catalog from sensor traces, ranks process parameters by
how reliably they explain a response, and predicts wafer yield with gradient-boosted trees.
"""

__version__ = "0.1.0"
