"""Operators that prepare a corpus for training language models. Nothing else in the library depends on them.

All operators handle edge cases as follows, with any additional rules noted in their own docstrings:

- They read only the specified columns and return their own output columns, avoiding name collisions.
- Ids are integers. Rows with a null id cannot be referenced and are dropped.
- Null text is treated as empty. Text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
"""
