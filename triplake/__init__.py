"""A bronze, silver and gold lakehouse for taxi and for-hire vehicle trips, built on PySpark."""

__version__ = "0.1.0"
