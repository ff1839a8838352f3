"""Text preprocessing for language-model training: extraction, filtering, deduplication, tokenisation and packing.

The rest of the library doesn't depend on this package.
"""
