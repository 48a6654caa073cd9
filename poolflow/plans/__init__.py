"""Predefined queries, each a function of a Spark session and the input table directory.

A query runs an operator or job with its default parameters and returns the resulting DataFrame. Job
output is written to a new directory under `spark.checkpoint.dir`, so a query never modifies its
input. For custom parameters or a persistent warehouse, call the job directly or use the CLI.

Where a query can be expressed in SQL, `sql/<query>.sql` provides a DuckDB reference implementation
that is independent of the Spark code, and the tests compare the two.
"""
