"""Batch jobs over the baseball tables, composed from the operators and models.

Each job takes a SparkSession and an input directory and returns its main result. Jobs that also
write tables or models take an ``output_dir`` and publish all of their outputs there together.

A module's ``_sql`` counterpart defines the DuckDB reference queries that the tests compare against.
"""
