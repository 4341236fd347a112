"""Prepare a text corpus for training a language model.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing else in the
library imports this package, so it can be left out of an installation.
"""
