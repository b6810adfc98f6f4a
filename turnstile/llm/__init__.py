"""Operators for preparing training text at scale: language, duplicates, packing, archives and vector search."""
