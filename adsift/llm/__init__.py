"""Operators that prepare text for language-model training.

Nothing else in the library imports this package. Every operator takes a
DataFrame and names the columns it reads; ``jobs`` applies them to the
``documents`` and ``conversations`` tables of a folder.
"""
