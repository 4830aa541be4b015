"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with ``doc_id`` and ``text`` columns and share these conventions:

- Each row is one document, even if its id is null or duplicated. Null text is treated as empty.
- When selecting the smallest id, nulls sort last.
- Added columns replace existing columns of the same name. All other columns are left unchanged.
"""
