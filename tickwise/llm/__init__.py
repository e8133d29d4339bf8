"""Operators of a training-data pipeline over documents, pages, conversations and embeddings.

Each module holds one operator and the job that applies it to a folder of
tables. Nothing else in the library imports this package.
"""
