"""Streaming jobs that incrementally update warehouse tables from an input table.

These jobs accept arbitrarily late data, so none sets a watermark. State per movie, credit or change
is stored in warehouse tables, which are committed atomically with each micro-batch ID.

``results_sql.py`` defines the expected final results in DuckDB SQL for the tests.
"""
