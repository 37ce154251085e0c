"""Predefined queries: each takes a SparkSession and an input directory and returns a DataFrame.

Stateful queries write to an empty store in the shared scratch directory and return the data read
back from it. To persist results, run the jobs in ``waferlytics.plans`` with your own output
directory. ``sql/`` contains equivalent plain SQL queries that the tests use as a reference.
"""
