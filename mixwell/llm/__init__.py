"""Operators that prepare text corpora for training language models.

A *documents* table is any DataFrame with an integer ``doc_id`` and a string ``text``. Unless an
operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD;
- texts are processed in full, without truncation;
- ``doc_id`` may be null or duplicated, and each input row is processed independently;
- other columns are ignored, so their names and values cannot affect the result;
- empty input produces an empty result with the usual schema.
"""
