"""Text preprocessing for LLM training: filtering, deduplication, decontamination and packing.

Operators take a DataFrame with an integer `doc_id` and a string `text`, and ignore other columns
unless documented otherwise. Nothing else in the library depends on this package.
"""
