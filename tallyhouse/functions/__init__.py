"""Spark SQL expression builders.

Each builder takes a SQL string, usually a column name, and returns a SQL string. Catalog views can
only be defined in SQL, so strings let the published marts share one definition with DataFrame
code, which passes them to ``named_columns``, ``expr`` or ``selectExpr``. Everything is a built-in
Spark expression; there are no Python UDFs.
"""
