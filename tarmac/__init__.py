"""tarmac: airline-operations analytics on Apache Spark.

The package cleans raw flight, cancellation, weather and airport feeds,
joins them into enriched flights, builds daily marts and a star-schema
warehouse, answers punctuality / disruption / weather reports, detects
delay spikes with rolling z-scores, and trains and applies a logistic model
of late departures.  Everything is expressed as DataFrame / Spark SQL /
``pyspark.ml`` operations so that Catalyst plans the work and it scales out
with the cluster.

Layout
------
``functions``  column expressions shared by the operators (text, numbers, dates)
``sources``    feed readers with declared schemas, table sinks, work folders
``operators``  ``DataFrame -> DataFrame`` building blocks
``plans``      end-to-end jobs taking ``(spark, feeds_dir)``; ``plans.reference_sql`` states the
               batch rules as DuckDB SQL, which the test-suite runs as an independent check
``streaming``  Structured Streaming versions of the ingest, enrichment, mart, alert and scoring jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
