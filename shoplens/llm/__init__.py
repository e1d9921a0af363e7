"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator with a general interface over a DataFrame, and
the job that applies it to a folder of tables. Nothing else in the package
imports this subpackage.
"""
