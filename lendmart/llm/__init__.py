"""Operators that prepare a text corpus for training language models.

Each module implements either one operator, as DataFrame transformations, or a data structure used
by an operator's tasks. `jobs` applies the operators to stored tables. Nothing else in the library
depends on this package.

Operators that add columns preserve every input row and overwrite any column of the same name.
"""
