"""Operators that prepare text, web pages and embeddings as training data for language models.

Each module holds one operator with a DataFrame interface; ``jobs`` applies
them to the corpus tables. Nothing outside this package imports it.
"""
