"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this package. Its README describes the operators.
"""
