"""Iterative graph algorithms over addresses and tokens. Each iteration materializes its result."""
