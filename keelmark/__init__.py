"""Point-in-time LNG cargo economics on Spark.

``functions`` builds column expressions, ``operators`` and ``models`` transform DataFrames, ``sources`` reads
and writes tables, ``jobs`` and ``streaming`` keep a store up to date, and ``plans`` runs any of these against
a folder of Parquet tables.
"""

__version__ = "0.2.0"
