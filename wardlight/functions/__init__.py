"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, so the same definition works in DataFrame code,
stored views and SQL functions, and is evaluated entirely in the JVM.
"""
