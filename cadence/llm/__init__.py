"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (or vectors); ``jobs``
applies them to a folder of tables.  Nothing outside this package imports it.
"""
