"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, an operator returns every input row with result columns added, and follows these rules:

- Other columns pass through unchanged, unless a result column with the same name overwrites them.
- Null text is treated as empty, and texts are never truncated.
- A null ``doc_id`` sorts last. Rows with the same id but different texts are distinct documents,
  in an arbitrary but deterministic order.
- Empty input produces an empty result with the usual schema.
"""
