"""prlens: Spark analytics over pull requests opened by coding agents.

The library reads Parquet tables of repositories, pull requests, reviews,
review comments, discussion comments and commit details, and computes
language rankings, review-depth measures, refactoring-phrase cohorts,
data-quality reports, graph measures and streaming summaries.

Layout:

* ``prlens.sources``   – table readers with column checks, report writers.
* ``prlens.functions`` – ``Column -> Column`` helpers (text, time, numbers,
  phrase lexicon).
* ``prlens.operators`` – reusable ``DataFrame -> DataFrame`` building blocks
  (joins, aggregates, rankings, snapshots, graphs, reply threads).
* ``prlens.plans``     – the analyses, each a function of input DataFrames.
* ``prlens.streaming`` – Structured Streaming jobs.
* ``prlens.jobs``      – one function per analysis taking
  ``(spark, dataset_root)``: reads the tables and returns the result.
"""

__version__ = "0.1.0"
