"""Batch jobs and reports.

Each module has two kinds of entry point: a transformation, such as ``find_reporting_gaps``, takes
DataFrames, and a job, such as ``reporting_gaps``, runs it on a dataset directory. Constants ending in
``_SQL`` are equivalent DuckDB queries, used as reference implementations in the tests.
"""
