"""Text preprocessing for LLM training: ingestion, filtering, deduplication and sequence packing.

Each operator takes and returns DataFrames. ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
