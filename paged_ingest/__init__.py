"""Distributed ingestion of paged, rate-limited JSON APIs into Spark tables.

The package has five parts:

* ``sources``   – the paging client that runs on executors, a Python data source
  (``spark.read.format("paged_api")``) and a chunked scan over a table of
  parameter sets.
* ``functions`` – Column expressions: response envelope parsing, parameter
  overlay and partition naming.
* ``operators`` – DataFrame-to-DataFrame jobs over the tables that ingestion
  leaves behind: the request log, landed files, chunks, jobs and limits.
* ``plans``     – multi-step jobs (chunked downloads with a manifest, exports)
  and one function per named query that reads a folder of tables.
* ``streaming`` – Structured Streaming versions of chunk ingestion, request-log
  auditing and response decoding.
"""

__version__ = "0.1.0"
