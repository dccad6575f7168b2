"""Operators that prepare text corpora for language-model training.

The package stands alone: the rest of the library does not import it.  Each module holds one operator
with a general interface; `jobs` applies them to stored tables.
"""
