"""Preparation of text collections for language-model training.

Every module holds one operator over a DataFrame of documents, pages or vectors,
and a query function of ``(spark, folder)`` that applies it to the folder's table.
Nothing outside this subpackage imports it.
"""
