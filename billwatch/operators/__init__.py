"""Relational building blocks of the audit, each a function of DataFrames."""
