"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Each module holds one operator with a
general interface; ``queries`` applies them to the tables of a folder.
"""
