"""Data sources: landed tables, raw server responses and live servers."""
