"""Scalar expression helpers.

Most take and return Spark SQL strings, so they compose with f-strings and work in ``selectExpr``,
``where``, ``F.expr`` and ``spark.sql``. They compile to built-in expressions.
"""
