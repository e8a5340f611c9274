"""Column builders shared by the operators.

Every builder returns a ``pyspark.sql.Column`` made of built-in functions, so
the rules run inside whole-stage code generation with no Python UDF.
"""
