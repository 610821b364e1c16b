"""Runnable jobs and reports that connect the sources to the models.

``warehouse_jobs`` and ``incremental`` refresh stored tables. ``reports`` contains the named
entry points that take ``(spark, data_dir)`` and return a DataFrame.
"""
