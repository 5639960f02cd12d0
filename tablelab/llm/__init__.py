"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries`` applies them to
the project's tables. Nothing else in the library depends on this subpackage.
"""
