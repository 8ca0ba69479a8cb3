"""Operators that turn web pages and raw documents into training data for language models.

The operators take and return DataFrames with the column names of the corpus tables: ``doc_id`` and
``text``; ``page_id``, ``url`` and ``html``; or ``vec_id`` and ``embedding``. Ids are integers.
Extra columns never affect an operator, regardless of their names, and empty input produces empty
output. Nothing else in the library depends on this package.
"""
