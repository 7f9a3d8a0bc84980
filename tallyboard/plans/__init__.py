"""Batch jobs, organized into one package per business domain.

Each job takes a SparkSession and a `source` (a directory of input tables or a `Tables` object) and
returns a DataFrame. The `.sql` file of the same name is an independent reference implementation.
"""
