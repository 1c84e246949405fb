"""Operators that turn crawled documents and pages into training data."""
