"""Batch jobs, grouped by domain.

A job is a function that takes a Spark session and a source (an extract directory, a store root or
a ``Dataset``) and returns a DataFrame. Each job has a ``<job>.sql`` file alongside it: a plain,
unoptimized DuckDB reference query that the tests compare the job's output against.
"""
