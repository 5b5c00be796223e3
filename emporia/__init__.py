"""emporia: real-time shop analytics on Spark DataFrames and Structured Streaming.

The package turns two raw topics of a web shop -- the app behaviour log and the
database change log -- into typed fact outputs, dimension snapshots, a
daily-active-device table and a wide order-line table, and answers the shop's
dashboard and search queries over them.  Every transformation is a
``DataFrame -> DataFrame`` function, so batch jobs and streaming jobs share it.

Sub-packages:

* ``sources``   -- table and topic readers, keyed and append-only table sinks
* ``functions`` -- column expressions: JSON decoding, UTC time, age, tokens
* ``operators`` -- the transformations themselves
* ``plans``     -- runnable queries of ``(spark, data_dir)`` over the raw tables
* ``streaming`` -- Structured Streaming jobs built from the same operators
"""

__version__ = "0.1.0"
