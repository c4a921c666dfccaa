"""Download, load, audit and analyse an exchange's derivatives tick data with PySpark."""

__version__ = "0.1.0"
