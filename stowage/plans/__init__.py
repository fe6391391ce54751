"""Spark jobs, organized by domain.

Each package's modules take and return DataFrames. Its `queries` module connects them to a dataset
directory as jobs with the signature `(spark, data_dir)`, and its `sql` directory holds equivalent
plain SQL queries that the tests compare results against.
"""
