"""Operators that turn a collection of raw documents into training data.

Each module is one operator: a DataFrame in, a DataFrame out, plus a short
query of ``(spark, tables_dir)`` that applies it to a folder of tables.
"""
