"""Spark-native refinement and reporting for chatbot triage sessions.

Session documents exported from a document store are landed as raw JSON,
refined into a 14-column curated row, checked for quality, published to an
append-only gold history and reported on, both in batch and as Structured
Streaming views.  Every step is written with Spark's DataFrame and SQL APIs so
that it partitions and scales with the data.
"""

__version__ = "0.1.0"
