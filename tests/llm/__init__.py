"""Tests for the corpus operators. All texts, addresses, numbers and insults in them are synthetic."""
