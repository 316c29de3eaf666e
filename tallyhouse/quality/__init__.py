"""Data quality checks for the input data and the assumptions that a distribution makes about it."""
