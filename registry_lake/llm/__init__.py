"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames of documents, conversations or
pages. ``queries`` applies the operators to the tables of a lake folder.
"""
