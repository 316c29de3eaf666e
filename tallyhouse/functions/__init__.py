"""Row-level SQL expression builders.

Each function takes and returns Spark SQL expression strings for use in `selectExpr` and `where`.
The expressions use only built-in functions, so they are evaluated entirely in the JVM.
"""
