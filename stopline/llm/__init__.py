"""Text corpus preparation for language-model training: filtering, deduplication, scoring, search and mixing.

A document table has an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, operators
return one row per input row, treat null text as empty, pass other columns through, overwrite columns that
share a name with an output column, and return an empty table for empty input.
"""
