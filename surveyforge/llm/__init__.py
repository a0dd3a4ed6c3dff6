"""Operators that turn a corpus of raw texts into language-model training data."""
