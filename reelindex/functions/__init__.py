"""Row-level expressions.

Most functions here take Spark SQL expression strings (usually a column name) and return one for
use in ``selectExpr``, ``where`` or ``expr``. Strings compose inside SQL lambdas and are sent to the
JVM in a single call, regardless of expression depth.
"""
