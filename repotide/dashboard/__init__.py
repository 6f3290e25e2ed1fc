"""Queries over the scored table that back the lists, charts and cards of a read-only dashboard."""
