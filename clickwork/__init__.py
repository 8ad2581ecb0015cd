"""clickwork: clickstream and event-time analytics on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators for click
and payment data (page views, unique visitors, top-N rankings, running
per-user statistics, late-data handling, timers and two-feed payment
reconciliation), plus ready-made jobs that read stored tables and streams.

Sub-packages:

* ``sources``   -- explicit schemas, table and stream readers, sinks.
* ``functions`` -- column expressions shared by the operators.
* ``plans``     -- skew-safe building blocks (ordered running aggregates,
                   threshold lookups, size-checked joins).
* ``operators`` -- the analytics operators themselves.
* ``streaming`` -- Structured Streaming forms of the operators.
* ``jobs``      -- one function per job, ``job(spark, base_dir)``.
"""

__version__ = "0.1.0"
