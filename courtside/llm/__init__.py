"""Text operators for preparing training corpora: extraction, filtering, deduplication, scoring, encoding.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to landed tables.
Nothing else in the library imports this package.
"""
