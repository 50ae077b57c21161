"""Operators that turn a raw text corpus into training data for language models.

Nothing else in shelfcast depends on this subpackage.
"""
