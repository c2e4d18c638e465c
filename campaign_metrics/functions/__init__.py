"""Column expressions shared by the operators.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""
