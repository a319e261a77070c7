"""Preparation of text for language-model training: de-duplication, mixing, archives, tokens."""
