"""LLM training data preparation: reading, filtering, deduplicating and tokenizing text.

The rest of the library does not depend on this package.
"""
