"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write tables also take an ``output_dir``. If a job's result can be expressed in SQL, a DuckDB
reference query with the same name is stored alongside it, and the tests validate the job against that query.
"""
