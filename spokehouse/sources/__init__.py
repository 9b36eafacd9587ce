"""Readers for price lists, rate sheets, weather documents, web feeds and stored objects."""
