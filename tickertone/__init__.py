"""Multi-symbol price and news-sentiment analytics, built on Spark DataFrames."""

__version__ = "0.1.0"
