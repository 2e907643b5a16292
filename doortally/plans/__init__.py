"""Batch jobs that build, serve and ingest the hourly series.

Every job takes a SparkSession and the directory of input tables, and returns its result. Jobs that
publish tables also take an output directory, and return the result as stored there.
"""
