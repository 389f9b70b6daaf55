"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents, conversations,
vectors or pages.  Nothing outside this subpackage imports it.
"""
