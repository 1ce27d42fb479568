"""Operators that turn a web-scale text corpus into training data."""
