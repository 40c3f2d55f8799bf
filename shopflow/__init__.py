"""Event analytics on Spark DataFrames and Structured Streaming.

The package cleans and analyses a web shop's event streams: page views,
cart events, payments, item sales, user sessions and the raw message
envelope they arrive in. Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans it and the same
logic runs over stored tables and over live streams.

Layout:

* ``sources``   -- table, file-stream, message-envelope and Avro readers/writers
* ``functions`` -- column expressions (tokenisers, JSON field decoding, times)
* ``operators`` -- the analytic operators, grouped by domain
* ``plans``     -- named queries: ``fn(spark, tables_dir) -> DataFrame``
* ``streaming`` -- long-running jobs with checkpoints, sinks and state
"""

__version__ = "0.1.0"
