"""Operators that turn a raw corpus into training data for language models.

Documents are DataFrames with an integer `doc_id` column and a `text` column. Null text is treated as empty,
and other columns are left unchanged regardless of their names. Nothing else in latewatch imports this package.
"""
