"""Prebuilt jobs for the billing database migration.

Each job takes a SparkSession and the directory containing the tables defined in ``tables``, and
returns a DataFrame. Jobs that write reports or state also accept a directory for them, which
defaults to a new directory under ``spark.checkpoint.dir``.

These modules only configure tables, keys and agreed thresholds. To validate another database, write
similar modules on top of ``operators``, ``plans`` and ``streaming``.
"""
