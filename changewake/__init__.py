"""A change-data-capture warehouse on PySpark: topics to bronze, silver and gold tables."""

__version__ = "0.1.0"
