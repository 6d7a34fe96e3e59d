"""Relational operators of the silver and gold layers, each a DataFrame -> DataFrame function."""
