"""Data sinks: state tables and live servers."""
