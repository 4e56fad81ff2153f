"""lakeshore: analytics jobs written as Spark DataFrame plans.

The package is organised by what the code does:

* ``sources``   - readers and writers: delimited text, CSV, JSON, catalog
  tables, keyed (upsert) tables, checked bulk loads and JDBC transfers.
* ``functions`` - Column expressions shared by many jobs (tokenisers,
  lenient casts, list columns).
* ``operators`` - reusable DataFrame operators: relational helpers, sparse
  matrix product, word statistics, full-text search, graph algorithms and
  machine-learning steps.
* ``streaming`` - Structured Streaming jobs that compute per micro-batch.
* ``plans``     - the named jobs, each a function of a SparkSession and the
  folder holding the input tables, returning a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
