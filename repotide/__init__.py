"""Track, score and explore source-code repositories with Apache Spark."""

__version__ = "0.1.0"
