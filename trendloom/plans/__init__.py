"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Queries that write tables use a new directory under ``spark.checkpoint.dir``; call the underlying
job to choose the location. Most modules have a matching ``<module>_sql.py`` with equivalent DuckDB
SQL, which the tests use as a reference.
"""
