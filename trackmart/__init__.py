"""Music-catalogue analytics on Spark.

The package cleans raw historic CSV export lines and landed playlist pages
into one typed track table, keeps the live playlist snapshot current with
Structured Streaming, and derives tables about genres, artists, labels,
release years and artist collaborations.  Every step is a DataFrame or
Column function built from Spark's own expressions, so the same code runs on
a laptop or a cluster.

Layout:

* ``functions``  Column -> Column helpers (parsing, formatting, lists)
* ``operators``  DataFrame -> DataFrame building blocks (explode, pairs, aggregates)
* ``sources``    reading and writing tables, text, JSON lines and Parquet
* ``plans``      the jobs: historic and live ingest, marts, reports, graph, sketches
* ``streaming``  Structured Streaming jobs over manifests, export files and pages
* ``jobs``       one entry point per named query, taking (spark, data_dir)
"""

__all__ = ["schemas"]
