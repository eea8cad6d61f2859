"""Order and delivery analytics for a healthy-food delivery service, built on PySpark.

The package turns the service's raw tables (cities, addresses, buyers, couriers,
menu, promotions, orders, baskets, payments, feedback, the order queue and applied
promotions) into typed tables, audits them against their declared rules, applies
set-based changes, moves them through delimited text, searches names by word and
produces the delivery reports the business runs.

Subpackages:

* ``sources``: reading tables with their declared schema; text export and import.
* ``functions``: column expressions (words, rounding, timestamps, JSON, labels).
* ``operators``: DataFrame-to-DataFrame building blocks (changes, audits, periods,
  search, profiles, data layout).
* ``plans``: ready-made jobs, each a function of ``(spark, base_dir)`` that reads
  the tables under ``base_dir`` and returns its result as a DataFrame.
* ``streaming``: Structured Streaming jobs over arriving order files.
"""
