"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operation with its own interface, and one function
``(spark, source_dir) -> DataFrame`` that applies it to the ``documents`` table.
"""
