"""Validated data lake tables, baseball efficiency reports and cloud cost analytics on PySpark."""

__version__ = "0.1.0"
