"""Operators that clean, extract, deduplicate and mix a text corpus for language-model training."""
