"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``, and follow these rules:

- Null text is treated as empty. Text is never truncated, regardless of length.
- A **document** is a distinct (id, text) pair, and the id may be null. Duplicate rows get the same
  result, and the output has one row per input row unless stated otherwise.
- Other columns are never read, so their names and nulls don't matter. Filters pass them through.
- Empty input produces an empty result with the usual schema.
- A **word** is a run of characters other than ASCII whitespace, unless stated otherwise. Words and
  n-grams are compared using hashes of at least 64 bits.
"""
