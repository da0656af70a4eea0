"""Tests for the corpus operators. All texts, URLs, insults and vectors in this package are synthetic test data."""
