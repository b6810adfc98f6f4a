"""Readers for landed API payloads and writers for table states."""
