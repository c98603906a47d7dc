"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Documents are rows with ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD;
- texts are never truncated, and offsets are zero-based, end-exclusive and measured in code points;
- an operator that adds columns overwrites existing columns of the same name and preserves all others;
- empty input produces an empty result with the usual schema.
"""
