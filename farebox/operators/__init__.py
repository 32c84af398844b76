"""Relational building blocks: lookups, decoding, frequency tables, checks."""
