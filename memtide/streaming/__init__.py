"""Structured Streaming jobs.

``start_*`` functions start a job on any input stream. Functions that take ``(spark, data_dir)`` run
the job on a table from a dataset directory, wait for it to process all input and return its output.
"""
