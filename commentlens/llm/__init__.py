"""Operators that turn a corpus into training data for language models. See README.md in this folder."""
