"""Whole jobs: each reads a data folder of raw tables and returns its result as a DataFrame.

The functions here take ``(spark, data_dir)`` plus keyword parameters with the
workload's defaults (reporting time, seeds, sizes), compose the operators and, where a
job publishes tables, return the stored table rather than the lazy plan.
"""
