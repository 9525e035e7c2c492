"""trawl: Spark-native analytics for network captures, device logs and media data.

The package is a set of plain DataFrame-to-DataFrame functions, grouped by role:

* ``trawl.sources``   - readers and writers (files, JDBC, stream envelopes).
* ``trawl.functions`` - column expressions (field splitting, time parsing, JSON).
* ``trawl.operators`` - relational, window, statistics, matrix, feature and model operators.
* ``trawl.streaming`` - Structured Streaming aggregations, keyed state and sinks.
* ``trawl.plans``     - complete jobs over named tables, each taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
