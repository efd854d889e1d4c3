"""Shared helpers for the text and embedding operators."""
