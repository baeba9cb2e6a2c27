"""Operators for preparing language-model training data: counting, scoring, filtering, joining, mixing, encoding."""
