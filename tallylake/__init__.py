"""A change-data-capture lake for bank transactions, with fraud analytics on top, in PySpark."""

__version__ = "0.1.0"
