"""Value-level and row-level expressions.

They are built as Spark SQL strings for ``selectExpr``, ``where`` and ``expr``. The expression for a
wide table has thousands of nodes, and a string needs one JVM call instead of one per node.
"""
