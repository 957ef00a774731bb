"""Skew-resistant joins, sorting and graph operations."""
