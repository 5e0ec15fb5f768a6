"""Shared SQL fragments (common table expressions) used by the reference SQL files."""
