"""Turn messy movie tables into features and binary predictions with PySpark."""

__version__ = "0.1.0"
