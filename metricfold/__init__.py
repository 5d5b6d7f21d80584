"""Downsampling of tagged time-series metrics on Spark.

A point is a metric name, a tag set, an event time in epoch seconds and a
double value.  A series is every point with the same metric and the same tag
set.  The package turns raw topic records or archived points into per-series,
per-window statistics (count, sum, max, min, last, avg), both as batch jobs
and as a Structured Streaming job that revises windows while late data
arrives, and it offers the reports a team running such a pipeline needs.

Every public function takes and returns DataFrames, so batch and streaming
share one code path; the modules are:

* ``sources``   -- table readers, the payload decoder, topic record parsers,
                   stream sources and sinks
* ``functions`` -- column expressions: series identity, window bounds, JSON
* ``operators`` -- the aggregations and reports
* ``plans``     -- ready-made jobs of (spark, data_dir) over the standard tables
* ``streaming`` -- the live downsampling job, streaming ingest and upserts
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
