"""A star-schema warehouse for a music app's event logs and song catalog, built on Spark."""

__version__ = "0.1.0"
