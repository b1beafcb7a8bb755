"""Preparation of text corpora for language-model training, on Spark DataFrames.

Each module holds one operator with its own general interface; ``corpus_queries``
applies the operators to a folder of parquet tables.
"""
