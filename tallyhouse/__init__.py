"""Commerce and operations analytics on Spark, from raw extracts to dashboard marts."""

__version__ = "0.1.0"
