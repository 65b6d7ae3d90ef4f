"""Text corpus preprocessing for language model training.

Operators read documents from the ``doc_id`` (integer) and ``text`` columns. Unless documented
otherwise, they handle edge cases as follows:

- Null text is treated as empty, and text is never truncated.
- Every row is a document, even if its ID is null or duplicated.
- Extra columns are ignored, or passed through unchanged by operators that return their input rows.
  Their names never collide with temporary columns.
- Empty input produces an empty result with the usual schema.
"""
