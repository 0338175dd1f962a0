"""Named queries. Each takes a SparkSession and the source table directory, and returns a DataFrame.

A query that wraps a job runs that job in a new subdirectory of the shared scratch directory,
and returns the job's stored output. The source tables are never modified.
"""
