"""tickstar: equity price and company-profile ELT on Apache Spark.

Raw JSON tick messages and company profile envelopes are parsed into typed
staging tables, deduplicated to the last-ingested version of every key,
maintained incrementally by upsert, and published as a star schema of a price
fact and a company dimension that is then checked for unique, non-null and
valid keys.

Sub-packages:

* ``functions``  column expressions (JSON paths, casts, clocks, keys)
* ``operators``  DataFrame -> DataFrame steps (parsing, dedup, upsert, checks)
* ``sources``    tables, landing folders and the tick topic
* ``plans``      the models and the refresh jobs that chain them
* ``streaming``  Structured Streaming versions of the feeds
* ``jobs``       one callable per published query, ``(spark, data_dir)``
"""

__version__ = "0.1.0"
