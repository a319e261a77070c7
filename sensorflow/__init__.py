"""sensorflow: collect, check and load IoT telemetry with Spark.

Readings arrive as schemaless JSON text, either as raw collector posts or as
records on broker topics.  The package turns them into typed, delay-flagged
records, routes them by topic, turns database change feeds into uniform change
events, and loads the results into files, search indexes and relational tables.
Every transform is a plain ``DataFrame -> DataFrame`` function, so the same code
runs over a batch table and a Structured Streaming source.
"""

from sensorflow.session import configure

__all__ = ["configure"]
