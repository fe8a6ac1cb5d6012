"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- Every row is a document, even if its id is null or duplicated.
- Extra columns may have any names and values. Reports drop them and filters preserve them.
- Empty input produces an empty result with the usual schema.
"""
