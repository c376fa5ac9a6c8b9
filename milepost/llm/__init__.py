"""Operators that turn crawled documents into training data for a language model.

Unless documented otherwise, a documents DataFrame has a long ``doc_id`` and a string ``text``.
Other columns pass through, except that an output column replaces any column of the same name.
"""
