"""Batch jobs that read an input directory, run operators and persist tables to a state directory."""
