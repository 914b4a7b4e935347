"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any other columns).  Operators read only the columns they name, so extra
columns, also ones named like their outputs, never clash.
"""
