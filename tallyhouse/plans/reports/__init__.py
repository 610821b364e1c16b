"""Named reports, grouped by domain. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a warehouse location or a folder of raw tables; see ``plans.layers.Layers``. The
``sql`` folder contains DuckDB reference queries that the tests use to verify the reports independently.
"""
