"""Preparation of language-model training text: filters, deduplication, mixing and tokenization.

Operators take and return DataFrames.  Texts are columns of a ``documents``
table (``doc_id``, ``text`` and any further columns); ``queries`` holds the
named jobs that read a table folder.  Nothing outside this package uses it.
"""
