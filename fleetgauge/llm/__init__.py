"""Text corpus preparation for language model training: filtering, deduplication and encoding.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and processes full documents
of any length. Unless its docstring says otherwise:

- it returns one row per input row, including duplicates and rows with a null id, and adds its
  output columns. An input column with the same name as an output column is replaced;
- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- empty input produces an empty DataFrame with the same columns.

Nothing else in the library imports this package.
"""
