"""Order analytics on Apache Spark: from raw shop feeds to Bronze, Silver and Gold tables."""

__version__ = "0.1.0"
