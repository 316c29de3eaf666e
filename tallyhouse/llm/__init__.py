"""Operators for preparing LLM training data from a web crawl.

Each operator takes DataFrames with a few required columns and ignores the rest. Its docstring describes
how nulls, empty texts, ties and duplicate rows are handled. Empty input produces empty output, and
texts are never truncated. Nothing else in the library depends on this package.
"""
