"""Operators that prepare text for language-model training, as Spark jobs.

Each module holds one operator over DataFrames; ``jobs`` runs them over a
folder of tables. Nothing outside this package imports it.
"""
