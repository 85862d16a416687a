"""Operators that prepare a text corpus for training a language model.

Each module implements one operator that takes DataFrames and returns a DataFrame. Documents require ``doc_id`` and
``text`` columns; other columns never affect the result, regardless of their names. ``queries`` applies the operators
to a folder of tables, and ``kernels`` contains the NumPy routines that tasks run on size-bounded batches.

Nothing else in the library imports this package.
"""

from polltide.core.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
