"""Predefined queries over the standard tables (see ``clickloom.sources.tables``).

Each query takes a SparkSession and the tables directory, and returns a DataFrame. Queries that also
write results accept an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain the equivalent DuckDB SQL; the tests compare the results of the two.
"""
