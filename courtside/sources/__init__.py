"""Readers of the landed tables and raw JSON documents, and table writers."""
