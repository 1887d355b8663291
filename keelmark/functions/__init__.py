"""Column builders for time zone conversion, contract symbols, line parsing and voyage economics.

A builder takes column names or SQL expressions and returns a ``Column``. Expressions are written as SQL
strings so that each needs a single JVM call, whereas every ``Column`` operator makes several.
"""
