"""Named queries over a data directory.

Each query is a function that takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and
returns a DataFrame. Queries that run a job write its output to a temporary directory; run the job
directly or from the command line to persist the tables.
"""
