"""Readers, writers and the output directories that jobs commit their results to."""
