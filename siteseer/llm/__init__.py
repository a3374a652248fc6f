"""Operators that turn raw pages, documents and conversations into training data for language models.

Unless documented otherwise, null text is treated as empty, text is not truncated, duplicate rows are processed
independently, and empty input produces empty output. Operators that add columns overwrite existing columns of the
same name and preserve all others.
"""
