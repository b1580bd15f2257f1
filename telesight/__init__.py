"""Sales-operations analytics on Spark: feeds, merges, derived tables and reports."""

__version__ = "0.1.0"
