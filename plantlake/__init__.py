"""Manufacturing analytics on Spark: from shop-floor workbooks to a star schema and features."""

__version__ = "0.1.0"
