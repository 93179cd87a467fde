"""adpulse: ad-tracking event analytics on Apache Spark.

Decodes JSON tracking records delivered through a message topic, keeps a
day-partitioned text archive of them, counts exposures (impressions) and
clicks per day, upserts those totals into report tables, resolves device
identifiers to persons, and tracks consumer read positions.  The same
DataFrame operators serve batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
