"""Sentiment analytics for social-media comments about brands, on Spark.

The package turns labelled post exports, landed listing pages from a comment
crawler and a topic of comment messages into the tables and live views an
analytics dashboard needs: sentiment totals, complaint-reason rankings, scores,
time-bucketed trends and latest-comment feeds.

Layout:

* ``aerosent.functions`` - column expressions (text cleaning, time buckets,
  label handling).  Everything there stays inside the JVM.
* ``aerosent.operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``aerosent.sources`` - readers and writers (Parquet tables, CSV, JSON
  messages, JDBC).
* ``aerosent.plans`` - complete jobs that read a directory of tables and return
  one result each.
* ``aerosent.streaming`` - the same computations as Structured Streaming
  queries with checkpointed, replay-safe sinks.
"""

__version__ = "0.1.0"
