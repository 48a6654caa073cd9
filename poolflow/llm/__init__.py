"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Every operator processes
full texts of any length and returns an empty result for an empty corpus. Extra columns may have any
name and contain nulls: reports omit them, and cleaning functions pass them through unchanged.

These operators run Python on the executors, which therefore need the `llm` extra installed. The
rest of the library does not depend on this package.
"""
