"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with the columns ``doc_id`` (long) and ``text``.
Unless documented otherwise, all operators follow these rules:

- Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
  Empty input produces empty output.
- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are never truncated. Task memory scales with the longest text, not with corpus size.
  The most memory-intensive steps process long texts in chunks, which does not affect the result.
- The output contains the input columns listed in ``keep`` plus the operator's columns, which
  overwrite kept columns of the same name. All other input columns are ignored, regardless of name.
"""
