"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Texts are always processed whole.
"""
