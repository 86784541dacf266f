"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- a null `text` is treated as empty, and a null `doc_id` sorts last;
- rows with the same `doc_id` and `text` are duplicates of one document and share one result;
- other columns pass through, but are overwritten if their name matches an output column.
"""
