"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Spark handles partitioning, joins and shuffles; within a task,
documents are processed in batches with NumPy and Arrow.
"""
