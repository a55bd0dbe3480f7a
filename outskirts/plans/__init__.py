"""Batch jobs, one package per dataset.

A job is a function that takes a SparkSession and paths and returns a DataFrame. ``data_dir`` is the
directory of raw tables. If ``cache_dir`` or ``output_dir`` is omitted, the job writes its files to the
session's shared scratch directory instead.
"""
