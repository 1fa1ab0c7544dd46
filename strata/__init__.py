"""strata: bronze, silver and gold data jobs built on Spark.

The library turns landed files and change feeds into clean, queryable
tables: incremental JSON and CSV ingestion with remembered and evolving
schemas, data-quality rules that warn, drop, quarantine or fail, type 1 and
type 2 slowly changing dimensions, lookup joins, pivots and aggregates, table
layout jobs, and lineage and quality reports read from a job event log.

Subpackages:

* ``functions`` - column expressions (parsing month-first timestamps,
  lenient numeric text, JSON access).
* ``sources``   - reading, landing and writing files and catalog tables.
* ``operators`` - DataFrame-to-DataFrame building blocks (quality rules,
  change capture, neighbours in key order, layout, reshaping).
* ``streaming`` - incremental file ingestion and micro-batch writers.
* ``plans``     - the end-to-end jobs of each workload, one function per
  published table, each taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
