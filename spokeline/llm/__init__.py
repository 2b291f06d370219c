"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless stated otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a separate document, including duplicate rows and rows with a null id. Null ids sort last.
- Extra columns may have any name. Operators that return documents pass them through; other operators ignore them.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
