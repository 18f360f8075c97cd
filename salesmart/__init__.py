"""salesmart: batch analytics for marketplace order data on Apache Spark.

The library lands raw order tables in a bronze/silver/gold lake, checks their
keys and types, loads warehouse tables by replacement, keyed upsert or daily
increment, and builds a product dimension, a sales fact and monthly category
reports. Every job is a plain function over DataFrames, so Catalyst plans the
whole chain and rows never pass through the Spark driver.

Packages:

* ``salesmart.functions``  column functions (timestamp parsing, cents, classes)
* ``salesmart.sources``    table readers, file formats, JDBC
* ``salesmart.operators``  reusable table operators (key checks, upsert,
  graph components, PageRank, sketches)
* ``salesmart.plans``      the marts, reports, loads and pipelines
* ``salesmart.streaming``  Structured Streaming jobs over the order change feed
"""

__version__ = "0.1.0"
