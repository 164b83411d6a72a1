"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a DataFrame of documents, pages or vectors;
``queries`` applies them to a folder of tables.
"""
