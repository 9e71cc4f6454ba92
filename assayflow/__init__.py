"""assayflow: per-researcher feature tables from lab activity records, built on Spark.

The package turns raw researcher, compound and experiment records into a feature table
(experiment count, mean run time and most frequently used compounds per researcher),
parses the lab's comma-plus-tab upload files, publishes results idempotently and offers
the reports, sketches, graph and streaming jobs that sit around that table.

Layout:

- ``sources``    readers for the lab tables, raw upload lines and delimited files
- ``functions``  column expressions (token parsing, dates, text normalisation)
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      whole jobs of ``(spark, data_dir)`` that read the lab tables
- ``sinks``      catalog tables, idempotent publishing, JSON and partitioned export
- ``streaming``  Structured Streaming jobs over experiment records and the change feed
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
