"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general interface; ``queries`` applies them to the
corpus tables. Nothing else in the library depends on this package.
"""
