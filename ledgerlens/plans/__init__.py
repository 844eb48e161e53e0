"""Batch jobs.

Each job takes a SparkSession and ``data_dir``, the directory of input tables, and returns its main result. Jobs
that write output also take ``out_dir``; if it is omitted, output is kept only for the lifetime of the application.
"""
