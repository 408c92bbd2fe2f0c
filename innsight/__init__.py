"""Hotel booking, weather and price-tick analytics on Spark.

The package is a set of functions from DataFrames to DataFrames, grouped by
what they do:

- ``functions``: column expressions (strict dates, stay classes, message
  decoding, tick-line parsing).
- ``sources``: file, catalog, message-topic and snapshot readers and writers.
- ``operators``: batch transformations (hotel occupancy, weather means,
  stay profiles, tick windows, data-quality reports).
- ``streaming``: the same work as Structured Streaming queries with
  checkpoints and replay-safe sinks.
- ``plans``: end-to-end jobs that chain the above over a folder of tables.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
