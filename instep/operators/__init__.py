"""Stateless DataFrame-to-DataFrame transformations."""
