"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its own interface, and a query function
``(spark, data_dir)`` that applies it to the tables ``documents``, ``pages``,
``labels``, ``benchmark`` or ``conversations``.
"""
