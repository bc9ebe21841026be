"""Operators that turn a raw text corpus into training data.

Each module holds one operator: a general function on DataFrames, and a query
function taking ``(spark, tables_dir)`` that runs it over a stored
``documents`` table.
"""
