"""Operators that turn a corpus into training data for language models. See README.md in this folder.

Operators read ``doc_id`` and ``text`` (plus ``lang`` or ``source`` where documented) and ignore all
other columns, so column names cannot collide. Null text is treated as an empty string.
"""
