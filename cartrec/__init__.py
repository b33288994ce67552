"""Spark jobs for shop-app add-to-cart facts, cart histories, document
collections and ALS recommenders.

The package is plain functions over DataFrames and Columns:

* ``functions`` - column expressions (JSON fields, lenient casts, date keys,
  text rendering).
* ``sources`` - project tables, day-partitioned catalogue tables, text files
  and JSON-lines document stores.
* ``operators`` - filters, aggregations, joins, quality reports, sketches
  and recommenders.
* ``plans`` - end-to-end jobs that read the project tables from a folder and
  return a DataFrame.
* ``streaming`` - Structured Streaming versions of the ingestion jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
