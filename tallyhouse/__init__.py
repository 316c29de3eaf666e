"""Retroactive reward distributions, computed with Spark from the raw tables of a token ledger."""
