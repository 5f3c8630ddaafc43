"""Operators that preprocess text for language model training.

Most take *documents*: a DataFrame with an integer ``doc_id`` column and a ``text`` column. They
process the full text and treat null as an empty string. Reports ignore all other columns and return
one row per input row, so empty input gives an empty report and duplicate rows are not deduplicated.
Filters pass all other columns through, regardless of their names.

Nothing else in the library depends on this package.
"""
