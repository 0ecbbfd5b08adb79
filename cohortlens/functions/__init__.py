"""Row-level rules and formulas as Spark SQL expression strings.

SQL strings compose with f-strings, can be passed directly to ``where`` and ``selectExpr``, and need only one
JVM call even for a large expression. ``sql.named`` converts them to columns for ``select`` and ``agg``.
"""
