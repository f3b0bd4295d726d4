"""Job entry points that run the operators on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist data also take
``warehouse_dir``; if it is omitted, a new warehouse is created in the session's shared directory.

Each module has a companion ``NAME_sql.py`` with equivalent DuckDB reference queries for the tests.
"""
