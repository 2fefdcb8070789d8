"""Airline on-time analytics on Spark.

Cleans raw on-time flight records, builds a star-schema warehouse (two
facts, six dimensions) with gapless surrogate keys, stages and exports it,
loads the cleaned flights into a relational table and runs reports, data
quality checks, network analyses and streaming jobs over the same data.

Every step is a DataFrame -> DataFrame function built from Spark's own
operators, so the same code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
