"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings, usually column names, and returns an expression
string for `selectExpr`, `where` or `expr`. The expressions use only built-in functions, so they run
inside the JVM, and a wide projection needs one Py4J call per column instead of one per operator.
"""
