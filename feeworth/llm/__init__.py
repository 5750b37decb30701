"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with `doc_id` and `text` columns; `queries` applies each one to the tables in a directory.
The rest of the library does not depend on this package.
"""
