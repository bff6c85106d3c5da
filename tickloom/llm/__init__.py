"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package. Its operators read ``doc_id`` and ``text``, plus
``source`` where documented. Operators that add columns preserve all other input columns and
overwrite any that share a name with an output column.
"""
