"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with an id and a text column, works on whole
texts, and ignores columns it does not name.  Nothing outside this package
imports it.
"""
