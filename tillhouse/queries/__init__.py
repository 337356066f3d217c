"""Predefined queries. Each takes ``(spark, source)`` and returns a DataFrame.

``source`` is the root of a warehouse, or a folder with an extract of the landing tables
(``orders_raw.parquet`` and so on). Queries never modify their source: a query that maintains a
table writes it to a scratch warehouse under ``spark.checkpoint.dir`` and returns the stored result.

``sql/`` contains reference SQL for most queries, and the tests compare their results against it.
"""
