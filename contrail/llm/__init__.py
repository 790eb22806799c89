"""Operators that turn raw crawled text into training data: filters, near-duplicate joins, mixing, token output.

Every operator takes a DataFrame with any further columns and keeps its rows on
the executors. Intermediate tables go to the folder in ``spark.checkpoint.dir``.
"""
