"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns and ignore or pass through any others.
`aerotally.llm.jobs` applies each operator to the tables in a corpus directory.
"""
