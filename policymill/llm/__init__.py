"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Document operators read an id column and a text column, and ignore all others regardless of name. Output rows are
identified by `doc_id` and `text_hash`; the hash distinguishes rows with duplicate or null ids.
"""
