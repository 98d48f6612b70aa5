"""Operators that prepare text corpora for language-model training.

Nothing else in the package imports this subpackage.
"""
