"""incimart: incident data marts on Apache Spark.

The package turns raw crime, traffic-accident and prosecutor case-file feeds
into a day-by-state emergency mart and the reports, checks and models built on
it.  Every transformation is a function over Spark DataFrames, so the same code
runs on a laptop session and on a cluster.

Layout:

* ``sources``   - readers and writers: Parquet tables, CSV feeds, JDBC, tables.
* ``functions`` - column-level cleaning rules (codes, dates, names, tokens).
* ``operators`` - reusable relational building blocks (lookups, counts, top-k,
  surrogate keys, constraints, percentiles, connected components).
* ``plans``     - the jobs and reports, one function per published query.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
