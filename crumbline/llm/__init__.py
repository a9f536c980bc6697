"""Operators for preparing language-model training data from a ``documents`` table.

Each module holds one operator with its own general interface, plus a job function of
``(spark, source_dir)`` that applies it with production settings to the whole table.
"""
