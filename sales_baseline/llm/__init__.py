"""Operators that prepare text for language-model training: extraction, filtering, matching and tokenisation."""
