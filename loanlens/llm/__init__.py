"""Operators that prepare text corpora for language-model training.

Each module holds one operator, written as ``DataFrame -> DataFrame`` steps with
its own parameters; ``jobs`` applies them to the tables of a folder.  Nothing
else in the library imports this subpackage.

Common conventions: a null text counts as an empty one, repeated rows are kept
and treated alike, an empty table gives an empty result, and an input column
that carries the name of an output column is replaced by it.
"""
