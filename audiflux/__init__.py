"""audiflux: audience and message data jobs on Spark.

The library turns segment exports ("segment -> visitors") into visitor
lists ("visitor -> segments") in batch and over event-time windows, lands
keyed message topics as partitioned JSON, and publishes tables as keyed
JSON messages or named objects.  Every job is a composition of DataFrame
and Structured Streaming operations; the caller owns the SparkSession.
"""

__all__ = ["schemas"]
