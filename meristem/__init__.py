"""Growth analytics for subscription businesses, built on Spark DataFrames."""

__version__ = "0.1.0"
