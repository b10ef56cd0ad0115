"""Reusable DataFrame operators.

Each operator takes and returns DataFrames and stays lazy: whole-table
statistics enter a row-wise expression as scalar subqueries, which Spark
evaluates once (merging those over the same input) instead of joining or
collecting.
"""
