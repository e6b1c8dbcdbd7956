"""Operators that prepare training data for language models from a corpus of documents."""
