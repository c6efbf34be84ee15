"""Text corpus preprocessing for language model training: filtering, deduplication, scanning and encoding.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated
as empty, invalid UTF-8 bytes are treated as U+FFFD, and empty input produces empty output. When an operator
passes the input columns through, its output columns overwrite any of the same name; other operators
ignore extra columns.

Nothing else in the library depends on this package.
"""
