"""Operators for preparing language-model training data: near-duplicates, decontamination, tokenising, scoring."""
