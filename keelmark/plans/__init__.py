"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Plans that write tables do so under ``target``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
