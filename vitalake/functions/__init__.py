"""Row-level transformations as Spark SQL expressions.

Each function takes a SQL string (usually a column name) and returns a SQL string, for use in
``selectExpr``, ``where``, ``F.expr`` or a catalog view. This sends an entire projection to the JVM
in one call. Invalid input yields null instead of raising, whether or not ANSI mode is enabled.
"""
