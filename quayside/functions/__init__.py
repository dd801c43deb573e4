"""Column expressions that use only Spark's built-in functions.

Column parameters of type `str` accept a column name or any other Spark SQL expression.
"""
