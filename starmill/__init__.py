"""starmill: warehouse modelling on Spark.

Raw feeds are cleaned by staging projections, shaped into a star schema with
stable hashed keys, aggregated into reporting marts, loaded incrementally in
batch or with Structured Streaming, kept as type-2 history for point-in-time
reads, and checked for quality before anything is published.

Every transformation is a plain function over DataFrames and Columns, so that
Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
