"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that publish tables write to a new directory under ``spark.checkpoint.dir``. To choose the
directory, call the underlying job in ``shorecount.plans`` or ``shorecount.streaming``.

Where plain SQL can express a query, ``<module>_sql`` has a DuckDB version. Tests compare the two.
"""
