"""Text preprocessing for language model training: cleaning, scoring, deduplication, tokenization and packing.

The text operators take a DataFrame with `doc_id` (long) and `text` (string) columns. Nothing else in the library
depends on this package.
"""
