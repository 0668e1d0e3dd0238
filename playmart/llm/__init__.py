"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents with a ``doc_id`` and a ``text``
column and leaves other columns alone. The functions of ``(spark,
tables_dir)`` apply an operator to ``<tables_dir>/documents.parquet`` with its
usual parameters.
"""
