"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators preserve
all input rows and columns, and an output column overwrites any input column with the same name.
"""
