"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take documents as a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- text is never truncated, regardless of length;
- each input row produces one output row, including duplicate rows and rows with a null or non-unique ``doc_id``;
- empty input produces empty output;
- other columns are ignored, regardless of name. Operators that return documents pass them through unchanged.
"""
